"""Near-duplicates by the share of word shingles in common: MinHash signatures joined by Hamming distance.

Of every shingle set a signature keeps one bit per MinHash, so two sets that share a part `s` of
their shingles differ in about `(1 - s) / 2` of the bits. The signature is cut into chunks. By the
pigeonhole principle two signatures of `m` chunks that differ in fewer than `2 * m` bits have a chunk
with at most one error. That error lies in one half of the chunk, so every chunk is filed twice, under
each of its halves, and a task enumerates the one-bit errors of the other half. This finds all pairs
within the distance, and no group of similar documents is ever listed pair by pair.

Pairs found this way only say which documents may be linked. They are gathered into families, and the
full shingle sets of each family decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kwhflow.llm.components import connected_components
from kwhflow.llm.frames import documents_of, map_batches
from kwhflow.llm.simhash import Forest, shingles
from kwhflow.session import run_folder

SEED = 42
HALF = 16  # bits of half a chunk
SKETCH = 64  # bits that a pair found by chance will not agree in
MISSED = 1e-4  # chance that no chunk shows a pair that lies right at the threshold
FEW = 16  # pairs of rows at neighbouring places that are told apart by their sketches
STEP = 256  # shingles that are hashed at once
GATHERED = 1 << 18  # signatures' halves that are compared at once
BLOCK = 1 << 20  # shingles of one block of a family


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct XXH64 hashes of the shingles, in order."""
    grams = set(shingles(text.lower().split(), size))
    return np.unique(np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64, len(grams)))


def chunks_for(percent: int) -> int:
    """Chunks needed so that a pair at the threshold has one with at most one error, but for a chance of MISSED."""
    error, width = (1 - percent / 100) / 2, 2 * HALF
    found = (1 - error) ** width + width * error * (1 - error) ** (width - 1)
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-found))) if found < 1 else 1


def signature(hashes: np.ndarray, bits: int) -> np.ndarray:
    """One bit for each of `bits` MinHashes: the parity of the smallest product with an odd number."""
    factors = np.random.default_rng(SEED).integers(0, 1 << 32, bits, np.uint32) | np.uint32(1)
    values, least = hashes.astype(np.uint32), np.full(bits, -1, np.int32).view(np.uint32)
    for start in range(0, len(values), STEP):
        np.minimum(least, (values[start:start + STEP, None] * factors).min(axis=0), out=least)
    return np.packbits(np.bitwise_count(least) & 1)


def shingle_sets(documents: DataFrame, shingle_words: int, chunks: int) -> DataFrame:
    """(doc_id, n_shingles, content, bits): `content` is the same for equal sets and null for empty ones."""
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in documents_of(batch):
            hashes = shingle_set(text, shingle_words)
            yield (doc_id, len(hashes), _content(hashes), signature(hashes, chunks * 2 * HALF + SKETCH).tobytes()) \
                if len(hashes) else (doc_id, 0, None, None)

    return map_batches(documents, rows, "doc_id long, n_shingles long, content long, bits binary")


def _content(hashes: np.ndarray) -> int:
    return xxh64_intdigest(hashes.tobytes(), SEED) - (1 << 63)


def _file_halves(contents: DataFrame, chunks: int) -> DataFrame:
    """(place, content, sketch): both halves of every chunk; the upper bits of `place` name one half, the lower hold the other."""
    names = np.arange(2 * chunks, dtype=np.int64) << 2 * HALF

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            halves = bits[:, :-SKETCH // 8].copy().view(">u2").astype(np.int64)
            others = halves.reshape(len(bits), chunks, 2)[:, :, ::-1].reshape(len(bits), -1)
            place = names | halves << HALF | others
            per_row = [np.repeat(c, 2 * chunks) for c in (np.asarray(batch.column("content")),
                                                          bits[:, -SKETCH // 8:].copy().view(np.int64).ravel())]
            for start in range(0, place.size, 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c.ravel()[start:start + (1 << 16)]) for c in (place, *per_row)],
                                                 ["place", "content", "sketch"])

    return contents.select("content", "bits").mapInArrow(run, "place long, content long, sketch long")


def _one_error(place: np.ndarray, content: np.ndarray, sketch: np.ndarray, allowed: int) -> pa.RecordBatch:
    """Links that join all rows with equal places, and all places that differ in one bit of the lower half.

    Chance brings together single rows at most, so those must agree in their sketches as well. For
    places with many rows one link says enough. Every set is linked to the smallest of its group only, which
    is mostly the same one wherever the group is met.
    """
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    places, size = place[first], np.diff(np.append(first, len(place)))
    sides = [np.stack([np.arange(len(place)), np.repeat(first, size)])]
    for bit in 1 << np.arange(HALF):
        clear = np.flatnonzero((places & bit) == 0)
        at = np.minimum(np.searchsorted(places, places[clear] | bit), len(places) - 1)
        found = places[at] == places[clear] | bit
        a, b = clear[found], at[found]
        pairs = size[a] * size[b]
        few = pairs <= FEW
        sides.append(np.stack([first[a[~few]], first[b[~few]]]))
        a, b, pairs = a[few], b[few], pairs[few]
        which = np.repeat(np.arange(len(a)), pairs)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        both = np.stack([first[a[which]] + offset // size[b[which]], first[b[which]] + offset % size[b[which]]])
        sides.append(both[:, np.bitwise_count(sketch[both[0]] ^ sketch[both[1]]) <= allowed])
    known, ends = np.unique(content[np.concatenate(sides, axis=1)], return_inverse=True)
    forest = Forest(len(known))
    forest.union(*ends.reshape(2, -1))
    linked = forest.label != np.arange(len(known))
    return pa.RecordBatch.from_arrays([pa.array(known[linked]), pa.array(known[forest.label[linked]])], ["a", "b"])


def candidates(contents: DataFrame, chunks: int, percent: int) -> DataFrame:
    """(a, b): links that join all sets whose signatures have a chunk with at most one error between them."""
    error = (1 - percent / 100) / 2
    allowed = math.ceil(SKETCH * error + 4.5 * math.sqrt(SKETCH * error * (1 - error)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted; only whole groups with the same upper half are compared."""
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.append(h, np.asarray(c)) for h, c in zip(held, batch.columns)]
            if len(held[0]) >= GATHERED:
                changes = np.flatnonzero(np.diff(held[0] >> HALF))
                if len(changes):
                    yield _one_error(*(h[:changes[-1] + 1] for h in held), allowed)
                    held = [h[changes[-1] + 1:] for h in held]
        if len(held[0]):
            yield _one_error(*held, allowed)

    return (_file_halves(contents, chunks).repartition(F.shiftright("place", HALF)).sortWithinPartitions("place")
            .mapInArrow(run, "a long, b long"))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with a position of its group: sets linked by at least `percent` of their union in common.

    The set with the most in common with all others is compared first. What it is linked to needs no
    comparison of its own, as every set outside that group is compared with all.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_column = owner[np.argsort(column, kind="stable")]
    starts, ends = np.cumsum(counts) - counts, np.append(0, np.cumsum(sizes))
    label = np.arange(len(sets))
    popular = np.argsort(-np.bincount(owner, counts[column]) / sizes, kind="stable")
    for one in popular:
        if one != popular[0] and label[one] == label[popular[0]]:
            continue
        mine = column[ends[one]:ends[one + 1]]
        length = counts[mine]
        places = np.repeat(starts[mine] - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(by_column[places], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[one] - common)
        label[np.isin(label, label[near])] = label[one]
    return label


def _check_families(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(a, b): links between the sets of each block pair of a family that have enough in common, one per set at most."""
    def linked(texts: dict[int, bytes]) -> Iterator[tuple[int, int]]:
        sets = {}
        for text in texts:
            hashes = shingle_set(text, shingle_words)
            sets[_content(hashes)] = hashes
        contents = list(sets)
        if len(contents) > 1:
            for content, label in zip(contents, link_sets(list(sets.values()), percent)):
                if content != contents[label]:
                    yield content, contents[label]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted by family and block pair."""
        now, texts, found = None, [], []
        for batch in batches:
            for *group, text in zip(*(c.to_pylist() for c in batch.columns)):
                if group != now:
                    found += linked(texts)
                    now, texts = group, []
                texts.append(text)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                found = []
        if found := list(linked(texts)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return (members.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
            .select("family", "low", "high", "text").mapInArrow(run, "a long, b long"))


def _members(documents: DataFrame, contents: DataFrame, families: DataFrame) -> DataFrame:
    """(family, low, high, text): one text of every set in a family, once for each pair of blocks that holds it.

    A family is dealt to blocks of bounded size, so a task never holds more than two of them.
    """
    placed = contents.join(families, contents.content == families.node, "left").select(
        "first_id", "content", "n_shingles", F.coalesce("component", "content").alias("family"))
    sizes = placed.groupBy("family").agg(F.count("*").alias("sets"), F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    dealt = placed.join(sizes.where("sets > 1"), "family").select(
        "first_id", "family", "blocks", F.pmod("content", "blocks").alias("block"))
    texts = documents.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    return (texts.join(dealt, texts.doc_id.eqNullSafe(dealt.first_id)).select("family", "block", other, "text")
            .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text"))


def similar_documents(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked when the distinct shingles in common are at least `percent` of all that either
    has; `component_id` is the smallest doc_id that links lead to, the document's own included. A text
    shorter than a shingle is one shingle. Null and blank texts have none and are linked to nothing.
    Equal sets are handled as one, so copies cost no comparisons. A repeated row comes back repeated.
    """
    chunks, folder = chunks_for(percent), run_folder(documents.sparkSession, "shingle-sets")
    shingle_sets(documents, shingle_words, chunks).write.parquet(folder)
    marked = documents.sparkSession.read.parquet(folder)
    contents = marked.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
    families = connected_components(candidates(contents, chunks, percent))
    links = _check_families(_members(documents, contents, families), shingle_words, percent)
    labels = connected_components(links)
    classes = contents.join(labels, contents.content == labels.node, "left").select(
        "content", "first_id", F.coalesce("component", "content").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = marked.join(classes.join(smallest, "component").select("content", "component_id"), "content")
    alone = marked.where("content is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "component_id").union(alone)
