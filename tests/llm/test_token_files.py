from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from kwhflow.llm import token_files

ODD = ["Hello, World's END!", " lead  double\t\ttab\nline\r\nend ", "naïve café ΣΑΣ İstanbul 123 456",
       "<|endoftext|> in<|startoftext|>side", "a b c\x85d\x1ce", "汉字 かな 😀👍🏽 é̂", "", "   ",
       "don't we'll ... ###$$$ x" * 50, "́start ́mid", "q" * 5000, "The END., x.,y ###., é. 12. H\u0331 T\u0308", "<|ENDOFTEXT|> H\u0331", "ẞtraße ŉa ǅ ªº ⅷ ﬁn"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def test_word_by_word_equals_whole_text(tokenizer_json):
    whole = Tokenizer.from_str(tokenizer_json)
    encoder = token_files.WordEncoder(tokenizer_json)
    for text, found in zip(ODD, encoder.encode([text.encode() for text in ODD])):
        ids = np.frombuffer(found, "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_files_round_trip(spark, tmp_path, tokenizer_json, monkeypatch):
    rows = [(i * 7 % 11, text, "x") for i, text in enumerate(ODD)] + [(50, None, "x"), (3, "again", "x"), (None, "no id", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(frame, folder, tokenizer_json, 2)
    whole = Tokenizer.from_str(tokenizer_json)
    got = token_files.read_tokens(spark, folder).collect()
    assert len(got) == len(rows)
    expected = sorted((-1 if d is None else d, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
                      for d, t, _ in rows for ids in [whole.encode(t or "", add_special_tokens=False).ids + [2]])
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == expected
    ordered = sorted(got, key=lambda r: r.start)
    assert [r.start for r in ordered] == np.cumsum([0] + [r.n_tokens for r in ordered])[:-1].tolist()
    keys = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert keys == sorted(keys)


def test_empty_table(spark, tmp_path, tokenizer_json):
    frame = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(frame, str(tmp_path / "none"), tokenizer_json, 2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_only_wanted_frames_are_read_and_damage_is_noticed():
    file, compressor = token_files.SeekableFile(), zstandard.ZstdCompressor()
    documents = {i: bytes([i]) * 4000 for i in range(20)}
    for doc_id, data in documents.items():
        file.add(doc_id, data, compressor)
    content = bytearray(file.content())
    unpacked = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert unpacked == b"".join(documents.values())
    _, offsets, entries = token_files.seek_table(io.BytesIO(content))
    file.entries[5] = (*file.entries[5][:2], 1)  # a wrong checksum, made up for this test
    damaged = io.BytesIO(file.content())
    assert dict(token_files.read_documents(damaged, [3, 17])) == {3: documents[3], 17: documents[17]}
    with pytest.raises(token_files.CorruptFrame):
        list(token_files.read_documents(damaged, [5]))
