"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

The links are found by joining a binary trie of the fingerprints with itself. Two nodes are
walked together and the bits in which their prefixes differ are added up; a pair of nodes is
given up as soon as that sum exceeds the error budget. With a budget of `b` bits, one of `b + 1`
blocks of the fingerprint must agree in full, so the trie is built once for every block moved to
the front: its top levels then allow no error, and each subtree below them is one unit of work
that Spark can place anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kwhflow.llm.components import connected_components
from kwhflow.llm.frames import documents_of, map_batches
from kwhflow.session import run_folder

BITS = 64
SEED = 42
ROW_ID = "struct<missing:boolean,id:long,row:long>"
LEAF = 64  # node pairs with at most so many fingerprint pairs are compared directly
FRONTIER = 1 << 19  # node pairs that are walked at once
SUBTREES = 1 << 17  # fingerprints that are gathered before their subtrees are walked


def shingles(words: list[bytes], size: int) -> list[bytes]:
    """Runs of `size` words joined by a space; fewer words give the whole sequence, none gives none."""
    if len(words) < size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprint(text: bytes, size: int) -> int:
    """The majority of each bit over the XXH64 hashes of the shingles; zero for a text without words."""
    grams = shingles(text.lower().split(), size)
    if not grams:
        return 0
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), ">u8", len(grams))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds the memory that a very long text takes
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(grams)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int, id_type: str = "long") -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed long."""
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in documents_of(batch):
            yield doc_id, fingerprint(text, shingle_words)

    return map_batches(documents, rows, f"doc_id {id_type}, bits long")


class Forest:
    """Connected components of array positions; each is labelled with its smallest position."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.label[left], self.label[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.label, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.label[self.label], self.label):
                self.label = up


def _compare(keys: np.ndarray, nodes: np.ndarray, budget: int, forest: Forest) -> None:
    """Link the fingerprints under each pair of nodes that differ in at most `budget` bits."""
    a, a_end, b, b_end, _ = nodes
    width = b_end - b
    size = (a_end - a) * width
    which = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
    left, right = a[which] + offset // width[which], b[which] + offset % width[which]
    near = (left != right) & (np.bitwise_count(keys[left] ^ keys[right]) <= budget)
    forest.union(left[near], right[near])


def self_join(keys: np.ndarray, starts: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Label sorted, distinct fingerprints that are linked within the subtrees beginning at `starts`.

    All fingerprints of a subtree share their first `depth` bits. A node is the range of its
    fingerprints in the sorted array. Pairs of nodes wait on a stack, so that the memory stays
    bounded however many of them lie within the budget.
    """
    forest = Forest(len(keys))
    ends = np.append(starts[1:], len(keys))
    stack = [(depth, np.array([starts, ends, starts, ends, np.zeros(len(starts), np.int64)]))]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
            continue
        small = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= LEAF
        _compare(keys, nodes[:, small], budget, forest)
        a, a_end, b, b_end, errors = nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            continue
        ones = np.append(0, np.cumsum(keys >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64))
        a_mid, b_mid = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b]
        apart = a != b
        children = np.concatenate([
            np.array([a, a_mid, b, b_mid, errors]), np.array([a_mid, a_end, b_mid, b_end, errors]),
            np.array([a, a_mid, b_mid, b_end, errors + 1]),
            np.array([a_mid, a_end, b, b_mid, errors + 1])[:, apart]], axis=1)
        stack.append((depth + 1, children[:, (children[0] < children[1]) & (children[2] < children[3])
                                          & (children[4] <= budget)]))
    return forest.label


def _blocks(budget: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of `budget + 1` blocks that cover the fingerprint."""
    edges = [BITS * i // (budget + 1) for i in range(budget + 2)]
    return [(start, end - start) for start, end in zip(edges, edges[1:])]


def _walk(blocks: list[tuple[int, int]], block: np.ndarray, subtree: np.ndarray,
          keys: np.ndarray) -> pa.RecordBatch:
    """The links within whole subtrees, turned back to the order of bits that the fingerprints have."""
    new = (block[1:] != block[:-1]) | (subtree[1:] != subtree[:-1])
    keys = keys.view(np.uint64)
    label = self_join(keys, np.flatnonzero(np.append(True, new)), min(w for _, w in blocks) % BITS,
                      len(blocks) - 1)
    linked = np.flatnonzero(label != np.arange(len(keys)))
    turn = np.array([start for start, _ in blocks], np.uint64)[block[linked]]
    ends = [(k >> turn | k << (np.uint64(BITS) - turn) % np.uint64(BITS)).view(np.int64)
            for k in (keys[linked], keys[label[linked]])]
    return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect every two values of `bits` differing in at most `max_bits`.

    A subtree gives no more links than it has fingerprints: those of a spanning forest.
    """
    blocks = _blocks(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted by block, subtree and bits; only whole subtrees are walked."""
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.append(h, np.asarray(c)) for h, c in zip(held, batch.columns)]
            if len(held[0]) >= SUBTREES:
                changes = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0))
                if len(changes):
                    cut = changes[-1] + 1
                    yield _walk(blocks, *(h[:cut] for h in held))
                    held = [h[cut:] for h in held]
        if len(held[0]):
            yield _walk(blocks, *held)

    def entry(block: int, start: int, width: int) -> Column:
        turned = F.shiftleft("bits", start).bitwiseOR(F.shiftrightunsigned("bits", BITS - start))
        return F.struct(F.lit(block).cast("long").alias("block"),
                        F.shiftrightunsigned(turned, BITS - width).alias("subtree"), turned.alias("turned"))

    tries = distinct.select(F.inline(F.array(*(entry(i, *block) for i, block in enumerate(blocks)))))
    return (tries.repartition("block", "subtree").sortWithinPartitions("block", "subtree", "turned")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int, id_type: str = "long") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked when their fingerprints differ in at most `max_bits` bits;
    `component_id` is the smallest doc_id that links lead to, the document's own included.
    Null and empty texts have fingerprint zero and are linked like any other. Equal fingerprints
    are one trie entry, so copies cost no comparisons. A repeated row comes back repeated.
    """
    marked = fingerprints(documents, shingle_words, id_type).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(links(distinct, max_bits))
    classes = (distinct.join(labels, distinct.bits == labels.node, "left")
               .select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = classes.join(smallest, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents without near-duplicates: of each component one row stays, that with the smallest doc_id.

    Rows are told apart by a number of their own, stored with them, as a doc_id may be null or repeated.
    Of rows with the same doc_id any one may stay; a null doc_id comes last.
    """
    spark, number = documents.sparkSession, "row"
    while number in documents.columns:
        number += "_"
    folder = run_folder(spark, "numbered")
    documents.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    row_id = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").cast("long").alias("id"),
                      F.col(number).alias("row"))
    found = near_duplicates(numbered.select(row_id.alias("doc_id"), "text"), shingle_words, max_bits, ROW_ID)
    later = found.where(F.col("doc_id.row") != F.col("component_id.row")).select(F.col("doc_id.row").alias(number))
    return numbered.join(later, number, "left_anti").select(documents.columns)
