"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search keeps one best way into each boundary between characters: a backpointer to the
boundary where the last piece began. Only boundaries within one maximum piece length can still be
continued. As soon as the backpointers from all of them lead through one common boundary, the
pieces up to it are final and their ids are committed, so the window stays short however long the
text is.

Models come in two kinds. In a unigram model the best way is the one with the highest sum of piece
scores. In a BPE model the right way is the one that merging gives; there, a piece may follow another
exactly if merging the two alone leaves them apart, and one way into each boundary passes that test.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from kwhflow.llm.caches import make_room
from kwhflow.llm.frames import documents_of

SPACE = "▁"  # stands for a space in pieces
CACHED_WORDS = 500_000
CACHED_BYTES = 64  # longer words and runs hardly ever recur
BLOCK = 256  # characters that the search takes in at once
CACHED_PIECES = 100_000
UNKNOWN_PENALTY = 10.0  # how far below the lowest score an unknown character lies

Edge = list[tuple[str, float]]

SCHEMA = "doc_id long, ids array<int>, n_ids long, decoded boolean"


class PieceModel:
    """Pieces, scores and flags of a SentencePiece model, and the streaming search over them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        spec = ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models without text normalisation are supported")
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.prefix_space = spec.normalizer_spec.add_dummy_prefix
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        self.pieces = [processor.id_to_piece(i) for i in ids]
        self.bytes = {i: bytes([int(self.pieces[i][3:5], 16)]) for i in ids if processor.is_byte(i)}
        self.byte_ids = {b[0]: i for i, b in self.bytes.items()}
        self.unknown = processor.unk_id()
        self.silent = {i for i in ids if processor.is_control(i)}
        plain = [i for i in ids if not (i in self.bytes or i in self.silent or processor.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: processor.get_score(i) for i in plain}
        self._prepare()

    def _prepare(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        self.starts = {piece[:k]: False for piece in self.ids for k in range(1, len(piece))}
        self.starts |= dict.fromkeys(self.ids, True)  # beginnings of pieces: whether they are pieces
        self.joined = {piece[k:k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.spaces_join = any(pair[0] != SPACE and pair[1] == SPACE for pair in self.joined)
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.ends: dict[str, tuple[Edge, Edge] | None] = {}
        self.follows: dict[str, dict[str, bool]] = defaultdict(dict)
        self.known_words: dict[bytes, bytes] = {}
        self.known_runs: dict[str, bytes] = {}
        self.surface = [b"" if i in self.silent else self.bytes.get(i) or piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(self.pieces)]

    def merged(self, text: str) -> tuple[list[str], Edge, Edge]:
        """Merge neighbours of the highest score, leftmost first, until none is left.

        Also tells the successive parts at the left and at the right end of the text, each with the
        lowest score that any merge had up to the one that took it; the parts that stay have none.
        """
        parts, lowest = list(text), np.inf
        left: Edge = [(parts[0], -np.inf)]
        right: Edge = [(parts[-1], -np.inf)]
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if (score := max(scores)) == -np.inf:
                break
            at, lowest = scores.index(score), min(lowest, score)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            for edge, taken, part in ((left, at == 0, parts[0]), (right, at == len(parts) - 1, parts[-1])):
                if taken:
                    edge[-1] = edge[-1][0], lowest
                    edge.append((part, -np.inf))
        return parts, left, right

    def edges(self, piece: str) -> tuple[Edge, Edge] | None:
        """The left and right ends of a piece while it is merged; None if merging never makes it."""
        if piece not in self.ends:
            if len(self.ends) > CACHED_PIECES:
                self.ends.clear()
            parts, left, right = self.merged(piece)
            self.ends[piece] = (left, right) if len(parts) == 1 else None
        return self.ends[piece]

    def stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging the text of two pieces gives just these two.

        Merges on either side do not touch the other, so only a merge across the boundary could change
        them. It happens if it scores higher than what would take one of the two parts that meet there.
        """
        if (ends := self.edges(piece)) is None:
            return False
        if not before:
            return True
        scores, left, right = self.scores, self.edges(before)[1], ends[0]
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = left[i], right[j]
            across = scores.get(a + b)
            if across is not None and across > a_taken and across >= b_taken:
                return False
            if a_taken >= b_taken:
                if a_taken == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def segments(self, blocks: Iterable[str]) -> Iterator[str]:
        """The pieces of a text that arrives in blocks of characters."""
        starts, scores, longest, merges = self.starts, self.scores, self.longest, self.merges
        window, back, last, best = "", [0], [""], [0.0]  # the lists: for each boundary of the window
        start = 0  # the boundary whose continuations come next
        for block in chain(blocks, [None]):
            if block is not None:
                window += block
                back += [-1] * len(block)
                last += [""] * len(block)
                best += [-np.inf] * len(block)
            # Without the characters that follow, the last boundaries cannot be continued yet.
            ready = len(window) if block is None else len(window) - longest + 1
            while start < ready:
                before = last[start]
                follows = self.follows[before]
                end = start + 1
                whole = starts.get(piece := window[start:end])
                if not whole:  # a character that is no piece may stand alone
                    if merges or best[start] + self.unknown_score > best[end]:
                        back[end], last[end], best[end] = start, piece, best[start] + self.unknown_score
                while whole is not None:
                    if whole and merges:
                        if back[end] < 0:
                            if (apart := follows.get(piece)) is None:
                                apart = follows[piece] = self.stay_apart(before, piece)
                            if apart:
                                back[end], last[end] = start, piece
                    elif whole and (total := best[start] + scores[piece]) > best[end]:
                        back[end], last[end], best[end] = start, piece, total
                    end += 1
                    if end > len(window):
                        break
                    whole = starts.get(piece := window[start:end])
                start += 1
                if start >= 4 * longest and (meet := self._meeting(back, start)):
                    yield from self._path(back, last, meet)
                    window, start, ready = window[meet:], start - meet, ready - meet
                    back, last, best = [0, *(b - meet for b in back[meet + 1:])], last[meet:], best[meet:]
        if len(self.follows) > CACHED_PIECES:
            self.follows.clear()
        yield from self._path(back, last, len(window))

    def _meeting(self, back: list[int], start: int) -> int:
        """The latest boundary on all paths to the boundaries that can still be continued."""
        live = {end for end in range(start, min(start + self.longest, len(back))) if back[end] >= 0}
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(back[latest])
        return live.pop()

    @staticmethod
    def _path(back: list[int], last: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end])
            end = back[end]
        return path[::-1]

    def piece_ids(self, piece: str) -> list[int]:
        if (i := self.ids.get(piece)) is not None:
            return [i]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]

    def _packed(self, text: str) -> bytes:
        """The ids of a text as integers. Where no piece joins two neighbouring characters, all paths
        meet; the runs between such places are searched one by one and remembered while they are short."""
        joined, known, packed, at = self.joined, self.known_runs, [], 0
        for end in [*(i for i in range(1, len(text)) if text[i - 1:i + 1] not in joined), len(text)]:
            run, at = text[at:end], end
            if (ids := known.get(run)) is None:
                blocks = (run[i:i + BLOCK] for i in range(0, len(run), BLOCK))
                ids = np.array([i for piece in self.segments(blocks) for i in self.piece_ids(piece)], "<i4").tobytes()
                if len(run) < min(CACHED_BYTES, len(text)):  # a run that is the whole text is the caller's to remember
                    known[run] = ids
            packed.append(ids)
        make_room(known, CACHED_WORDS, 0)
        return b"".join(packed)

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a UTF-8 text."""
        if not text:
            return np.empty(0, "<i4")
        if not self.prefix_space or self.spaces_join or text.startswith(b" ") or b"  " in text:
            first = SPACE if self.prefix_space else ""
            return np.frombuffer(self._packed(first + text.decode().replace(" ", SPACE)), "<i4")
        words, known = text.split(b" "), self.known_words
        new = set(words).difference(known)
        if make_room(known, CACHED_WORDS, len(new)):
            new = set(words).difference(known)
        for word in new:
            known[word] = self._packed(SPACE + word.decode())
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4")
        for word in new:
            if len(word) > CACHED_BYTES:
                del known[word]
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        """The UTF-8 text of the ids."""
        text = b"".join(map(self.surface.__getitem__, ids))
        return text[1:] if self.prefix_space and text[:1] == b" " else text


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One model per worker process, so that its caches outlive a task."""
    return PieceModel(model)


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, n_ids, decoded): the SentencePiece ids of every whole text.

    `model` is the content of a model file. `decoded` tells whether decoding the ids gives the text
    back; only texts that hold the space symbol U+2581 itself do not. A null or empty text has no ids.
    Repeated rows come back repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    target = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, decoded = [], []
                for _, text in documents_of(batch):
                    ids.append(pieces.encode(text))
                    decoded.append(pieces.decode(ids[-1].tolist()) == text)
                lengths = np.array([len(i) for i in ids])
                offsets = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
                values = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)), type=target.field("ids").type)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), values, pa.array(lengths), pa.array(decoded)], schema=target)

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)
