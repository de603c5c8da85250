"""Benchmark decontamination: benchmark items that documents contain, word for word or nearly so.

A window as long as the item slides over a document. Windows and items have SimHash fingerprints of
their five-word shingles; an index over fingerprint blocks finds every item within the Hamming radius
of a window, and the weighted similarity of the shingles themselves decides. Windows that share no
shingle with an item have similarity zero, so fingerprints are only made where a shingle is shared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kwhflow.llm.frames import documents_of, keep_texts, map_batches
from kwhflow.llm.words import plain_words

BLOCKS = 8  # of 8 bits each
NEAR_WORDS = 4096
ITEM_BYTES = 32 << 20  # text of the items that are held and compared at once
SCHEMA = "doc_id long, item_id long, first_word long, n_words long, similarity double"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MatchRules:
    """A match has this similarity at least. Texts that similar are well within `radius` of 64 bits."""

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 23


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` word hashes."""
    n = len(words) - size + 1
    found = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        found = (found ^ words[k:k + n]) * _MIX
        found ^= found >> np.uint64(29)
    return found


def window_fingerprints(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash of `width` shingles from each start; a shingle weighs as often as it occurs."""
    low, high = int(starts.min()), int(starts.max()) + width
    bits = np.unpackbits(shingles[low:high].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[starts - low + width] - sums[starts - low]
    return np.packbits(2 * ones > width, axis=1).view(">u8").ravel().astype(np.uint64)


class HammingIndex:
    """Fingerprints by their blocks. If two differ in at most `radius` bits, one of the blocks differs in
    at most `radius // BLOCKS`; each value of a block lists the fingerprints that near."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        values = np.arange(256, dtype=np.uint8)
        self.near = np.stack([np.bitwise_count(values[:, None] ^ block[None, :]) <= radius // BLOCKS
                              for block in self._blocks(fingerprints)])

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint8).reshape(-1, BLOCKS).T

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, fingerprint) positions of all pairs within the radius."""
        candidates = reduce(np.logical_or, (near[block] for near, block in zip(self.near, self._blocks(windows))))
        window, item = np.nonzero(candidates)
        within = np.bitwise_count(windows[window] ^ self.fingerprints[item]) <= self.radius
        return window[within], item[within]


class ItemIndex:
    """The items, by the number of their words."""

    def __init__(self, items: list[tuple[int | None, str]], rules: MatchRules):
        self.rules = rules
        self.word_hashes: dict[bytes, int] = {}
        self.sizes_of: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        grouped: dict[int, list[tuple[int | None, Counter, np.uint64]]] = defaultdict(list)
        for item_id, text in items:
            words = plain_words(text.encode())
            if not words:
                continue
            size = min(rules.shingle_words, len(words))
            self.word_hashes.update((w, xxh64_intdigest(w)) for w in words)
            shingles = shingle_hashes(np.array([self.word_hashes[w] for w in words], np.uint64), size)
            mark = window_fingerprints(shingles, np.zeros(1, np.int64), len(shingles))[0]
            grouped[len(words)].append((item_id, Counter(shingles.tolist()), mark))
            for shingle in set(shingles.tolist()):
                self.sizes_of[size][shingle].add(len(words))
        self.groups = {n: (group, HammingIndex(np.array([g[2] for g in group], np.uint64), rules.radius))
                       for n, group in grouped.items()}
        self.shingles = {size: np.array(sorted(known), np.uint64) for size, known in self.sizes_of.items()}

    def matches(self, text: bytes) -> Iterator[tuple[int | None, int, int, float]]:
        """(item_id, first word, words, similarity) of the best window for each item in the text."""
        words = plain_words(text)
        known = np.fromiter(map(self.word_hashes.get, words, repeat(0)), np.uint64, len(words))
        hashes = None
        for size, item_shingles in self.shingles.items():
            at = _runs(known != 0, size)
            if not len(at):
                continue
            found = shingle_hashes(known, size)[at]
            nearest = np.searchsorted(item_shingles, found) % len(item_shingles)
            shared = at[item_shingles[nearest] == found]
            if not len(shared):
                continue
            if hashes is None:
                hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
            shingles = shingle_hashes(hashes, size)
            places: dict[int, list[int]] = defaultdict(list)
            for position in shared.tolist():
                for length in self.sizes_of[size][int(shingles[position])]:
                    places[length].append(position)
            for length, positions in places.items():
                yield from self._compare(shingles, np.array(positions), length, length - size + 1)

    def _compare(self, shingles: np.ndarray, positions: np.ndarray, length: int, width: int) -> Iterator[tuple]:
        width = min(width, len(shingles))
        covers = np.zeros(len(shingles) - width + 2, np.int64)  # windows that hold a shared shingle
        np.add.at(covers, np.clip(positions - width + 1, 0, len(covers) - 2), 1)
        np.add.at(covers, np.minimum(positions, len(covers) - 2) + 1, -1)
        starts = np.flatnonzero(np.cumsum(covers[:-1]))
        group, index = self.groups[length]
        best: dict[int, tuple[float, int]] = {}
        # Windows that begin near one another are compared together, so memory does not grow with the text between hits.
        for some in np.split(starts, np.flatnonzero(np.diff(starts // NEAR_WORDS)) + 1):
            for window, item in zip(*index.search(window_fingerprints(shingles, some, width))):
                counts, start = group[item][1], int(some[window])
                inside = Counter(shingles[start:start + width].tolist())
                common = sum(min(n, inside[s]) for s, n in counts.items())
                similarity = common / (width + counts.total() - common)
                if similarity >= self.rules.similarity and similarity > best.get(item, (0.0,))[0]:
                    best[item] = similarity, start
        for item, (similarity, start) in best.items():
            yield group[item][0], start, length, similarity


def _runs(flags: np.ndarray, size: int) -> np.ndarray:
    """Starts of `size` flags in a row that are all set."""
    sums = np.append(0, np.cumsum(flags))
    return np.flatnonzero(sums[size:] - sums[:-size] == size) if len(flags) >= size else np.empty(0, np.int64)


def contaminated(documents: DataFrame, items: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    """One row per document and benchmark item that it contains, with the most similar place.

    Null and empty texts contain nothing and are contained in nothing. Items shorter than a shingle are
    compared whole. Equal items are all reported; repeated documents are, too. The items, a set of
    queries, are held in blocks of bounded size; every block is compared with all documents.
    """
    def search(index: Callable[[], ItemIndex]) -> DataFrame:
        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text in documents_of(batch):
                for match in index().matches(text):
                    yield doc_id, *match

        return map_batches(documents, rows, SCHEMA)

    return reduce(DataFrame.union, map(search, _indexes(items, rules)))


def without_contaminated(documents: DataFrame, items: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    """The documents that contain no item."""
    def search(rest: DataFrame, index: Callable[[], ItemIndex]) -> DataFrame:
        return keep_texts(rest, lambda text: next(index().matches(text), None) is None)

    return reduce(search, _indexes(items, rules), documents)


def _indexes(items: DataFrame, rules: MatchRules) -> Iterator[Callable[[], ItemIndex]]:
    """For each block of items, a function that gives its index; each task builds it once."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect()
        shared = items.sparkSession.sparkContext.broadcast([tuple(row) for row in held])
        built: list[ItemIndex] = []

        def index(shared: Broadcast = shared, built: list[ItemIndex] = built) -> ItemIndex:
            if not built:
                built.append(ItemIndex(shared.value, rules))
            return built[0]

        yield index
