from __future__ import annotations

import random

import numpy as np
import pytest

from kwhflow.llm import minhash
from kwhflow.session import shared_root

PERCENT = 85


def brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest reachable id of each document, comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    label = {d: d for d in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= PERCENT * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def made_up_texts(seed: int) -> dict[int, str | None]:
    """Originals with copies that differ in a few words, chains of copies, short, blank and null texts."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "x y z", "X  y\tz", "one two"]
    for size in (8, 20, 40, 150, 400):
        for _ in range(4):
            words = [f"w{rng.randrange(1000)}" for _ in range(size)]
            texts.append(" ".join(words))
            for _ in range(6):
                for _ in range(rng.randint(0, max(1, size // 40))):
                    words[rng.randrange(size)] = f"v{rng.randrange(1000)}"
                texts.append(" ".join(words))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block", [minhash.BLOCK, 300])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, block):
    shared_root(spark)
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = made_up_texts(block)
    rows = [(d, t, "x") for d, t in texts.items()]
    frame = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, content string").repartition(3)
    found = minhash.similar_documents(frame, 3, PERCENT).collect()
    assert len(found) == len(rows) + 5
    assert {r.doc_id: r.component_id for r in found} == brute_force(texts)


def test_empty_table_and_rows_without_id(spark):
    shared_root(spark)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.similar_documents(empty, 3, PERCENT).collect() == []
    odd = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (7, "A b c d"), (None, None)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in minhash.similar_documents(odd, 3, PERCENT).collect()), key=str)
    assert found == [(0, 0, None), (0, 2, 7), (0, 2, 7), (7, 2, 7)]


def test_a_dense_group_around_one_text_is_linked_in_full():
    rng = np.random.default_rng(1)
    original = rng.integers(0, 1 << 60, 200, np.uint64)
    copies = [np.append(original[rng.permutation(200)[:188]], rng.integers(0, 1 << 60, 12, np.uint64)) for _ in range(300)]
    sets = [np.unique(s) for s in [*copies, original, rng.integers(0, 1 << 60, 200, np.uint64)]]
    label = minhash.link_sets(sets, PERCENT)
    assert len(set(label[:-1])) == 1 and label[-1] != label[0]


def test_signatures_differ_in_half_the_part_not_shared():
    rng = np.random.default_rng(2)
    for shared in (20, 180):
        values = rng.integers(0, 1 << 63, 400 - shared, np.uint64)
        bits = [minhash.signature(s, 4096) for s in (values[:200], values[-200:])]
        expected = (1 - shared / (400 - shared)) / 2
        assert abs(np.bitwise_count(bits[0] ^ bits[1]).sum() / 4096 - expected) < 0.03
