from __future__ import annotations

import random

import pytest

from kwhflow.llm import simhash
from kwhflow.llm.components import connected_components


def brute_components(marks: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest reachable id of each id, comparing all pairs."""
    label = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if ((marks[i] ^ marks[j]) & (2**64 - 1)).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("max_bits", [0, 3, 5])
def test_links_connect_exactly_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(max_bits)
    values = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for value in values[:40]:
        for _ in range(4):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.append(value)
    values = [v - 2**64 if v >= 2**63 else v for v in dict.fromkeys(values)]
    frame = spark.createDataFrame([(v,) for v in values], "bits long").repartition(3)
    found = {r.node: r.component for r in connected_components(simhash.links(frame, max_bits)).collect()}
    expected = brute_components({v: v for v in values}, max_bits)
    assert {v: found.get(v, v) for v in values} == expected


def test_dense_group_is_walked_in_bounded_pieces(monkeypatch):
    import numpy as np
    keys = np.arange(3000, dtype=np.uint64)
    monkeypatch.setattr(simhash, "FRONTIER", 64)
    label = simhash.self_join(keys, np.array([0]), 16, 1)
    assert not label.any()  # neighbouring numbers chain through single bits


def test_near_duplicates_of_odd_texts(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base), (3, base.upper()), (9, base + " more"), (9, base + " more"), (1, None), (2, ""),
            (4, " \t\n"), (7, "one"), (8, "ONE"), (6, "one two"), (10, "x " * 200_000)]
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows],
                                  "doc_id long, text string, bits string, component long")
    got = simhash.near_duplicates(frame, 3, 3).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert {i: by_id[i].component_id for i in by_id} == {1: 1, 2: 1, 4: 1, 3: 3, 5: 3, 9: 3, 7: 7, 8: 7, 6: 6, 10: 10}
    assert by_id[1].fingerprint == "0" * 16
    kept = simhash.keep_first(frame, 3, 3)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 7, 10]
    assert simhash.near_duplicates(frame.limit(0), 3, 3).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = "a b c d e f g", "the quick brown fox jumps over it", "so many other words stand in here"
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()
    assert sorted(kept, key=lambda r: r.text) == [(1, one), (None, three), (2, two)]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    from xxhash import xxh64_intdigest
    text = "Ça va  bien\tmerci ça va bien"
    words = ["Ça", "va", "bien", "merci", "ça", "va", "bien"]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint(text.encode(), 3) & (2**64 - 1) == expected
