from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from kwhflow.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


ODD = ["a", " ", "      ", "  two  spaces ", "tab\tline\r\n\n", "汉字龘😀é", "x" * 3000, "ab" * 2000 + " ",
       "https://example.org/a_b?c=1234567890", "\x00\x01", "don't STOP!!! ..... -----", "á" * 70]


def test_same_ids_as_sentencepiece(model):
    own, other = pieces.PieceModel(model), SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    mixed = ["".join(rng.choice(["the", "ing", "er", " ", "  ", "é", "\n", "A", "7", ",", "龘", "th", "tion"])
                     for _ in range(rng.randint(1, 60))) for _ in range(400)]
    for text in ODD + mixed:
        ids = own.encode(text.encode()).tolist()
        assert ids == other.encode(text), text
        assert own.decode(ids) == text.encode()


def test_stream_commits_the_same_pieces_in_any_blocks(model):
    own = pieces.PieceModel(model)
    text = "antidisestablishmentarianism" * 40
    whole = list(own.segments([text]))
    assert whole == own.merged(text)[0]
    for size in (1, 7, 100):
        assert list(own.segments(text[i:i + size] for i in range(0, len(text), size))) == whole


def test_ids_are_committed_before_the_text_ends(model):
    own, taken = pieces.PieceModel(model), 0

    def characters():
        nonlocal taken
        while True:
            taken += 1
            yield "abcdefgh"[taken % 8]

    stream = own.segments(characters())
    for _ in range(1000):
        next(stream)
    assert taken < 20_000


def test_unigram_scores_give_the_best_sum():
    model = pieces.PieceModel.__new__(pieces.PieceModel)
    model.scores = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -1.2, "aba": -2.6, "bab": -3.9}
    model.ids = {piece: i for i, piece in enumerate(model.scores)}
    model.pieces, model.bytes, model.silent, model.merges = list(model.scores), {}, set(), False
    model._prepare()

    def best(text: str) -> float:
        return max((model.scores[text[:k]] + best(text[k:]) for k in (1, 2, 3) if text[:k] in model.scores),
                   default=0.0 if not text else float("-inf"))

    rng = random.Random(5)
    for _ in range(60):
        text = "".join(rng.choice("ab") for _ in range(rng.randint(1, 18)))
        found = list(model.segments(text))
        assert "".join(found) == text
        assert sum(model.scores[p] for p in found) == pytest.approx(best(text))


def test_documents(spark, model):
    other = SentencePieceProcessor(model_proto=model)
    rows = [(i, text, [1]) for i, text in enumerate(ODD)] + [(90, None, [1]), (91, "", [1]), (0, "a", [1]), (92, "▁", [1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    found = pieces.encode_documents(frame, model).collect()
    texts = {i: t or "" for i, t, _ in rows}
    assert len(found) == len(rows)
    assert all(r.ids == other.encode(texts[r.doc_id]) and r.n_ids == len(r.ids) for r in found)
    assert [r.doc_id for r in found if not r.decoded] == [92]
    assert pieces.encode_documents(frame.limit(0), model).count() == 0


def test_long_words_are_not_kept(model):
    own = pieces.PieceModel(model)
    texts = ["汉字龘" * 40 + str(i) + " and more" for i in range(50)]
    for text in texts:
        assert own.decode(own.encode(text.encode()).tolist()) == text.encode()
    assert max(map(len, own.known_words)) <= pieces.CACHED_BYTES
    assert max(map(len, own.known_runs), default=0) <= pieces.CACHED_BYTES
