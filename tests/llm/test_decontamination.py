from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np

from kwhflow.llm.decontamination import HammingIndex, ItemIndex, MatchRules, contaminated, without_contaminated
from kwhflow.llm.words import plain_words


def best_similarity(text: str, item: str) -> float:
    words, wanted = plain_words(text.encode()), plain_words(item.encode())
    if not words or not wanted:
        return 0.0
    size = min(5, len(wanted))

    def grams(some: list) -> Counter:
        return Counter(tuple(some[i:i + size]) for i in range(len(some) - size + 1))

    target, best = grams(wanted), 0.0
    for start in range(max(1, len(words) - len(wanted) + 1)):
        window = grams(words[start:start + len(wanted)])
        common = (target & window).total()
        best = max(best, common / max(1, target.total() + window.total() - common))
    return best


def test_same_matches_as_comparing_every_window(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)]

    def words(n: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(n)]

    items = {i: " ".join(words(n)) for i, n in enumerate([1, 3, 5, 12, 30, 30, 60, 90])}
    items[8] = items[5]
    documents = {}
    for i in range(80):
        passage = items[rng.randrange(9)].split()
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            passage[rng.randrange(len(passage))] = rng.choice(vocabulary + ["new"])
        documents[i] = ", ".join(words(rng.randrange(40))) + " " + " ".join(passage).upper() + "\n" + " ".join(words(20))
    documents |= {80: None, 81: "", 82: "!!", 83: items[4], 84: " ".join(items[7].split()[:-3])}
    frame = spark.createDataFrame([(i, t, 1.0) for i, t in documents.items()] + [(83, items[4], 1.0)],
                                  "doc_id long, text string, similarity double")
    benchmark = spark.createDataFrame([*items.items(), (20, None), (21, ""), (22, "?")], "item_id long, text string")
    got = contaminated(frame, benchmark).collect()
    expected = {(d, i): best_similarity(t or "", item) for d, t in documents.items() for i, item in items.items()}
    found = {(r.doc_id, r.item_id): r.similarity for r in got}
    assert found.keys() == {k for k, s in expected.items() if s >= 0.8}
    assert all(abs(found[k] - expected[k]) < 1e-9 for k in found)
    assert sum(r.doc_id == 83 and r.item_id == 4 for r in got) == 2
    kept = without_contaminated(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == documents.keys() - {d for d, _ in found}
    assert contaminated(frame.limit(0), benchmark).count() == 0
    assert contaminated(frame, benchmark.limit(0)).count() == 0


def test_index_finds_everything_within_the_radius():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**64, 40, np.uint64)
    windows = np.array([items[i % 40] ^ np.uint64(sum(1 << int(b) for b in rng.permutation(64)[:i % 30]))
                        for i in range(2000)], np.uint64)
    found = set(zip(*(a.tolist() for a in HammingIndex(items, 15).search(windows))))
    assert found == {(w, i) for w in range(2000) for i in range(40)
                     if (int(windows[w]) ^ int(items[i])).bit_count() <= 15}


def test_memory_does_not_grow_with_the_text_between_hits():
    item = " ".join(f"w{i}" for i in range(30))
    index = ItemIndex([(1, item)], MatchRules())
    text = f"{item} {'other words ' * 500_000}{item}".encode()
    tracemalloc.start()
    assert [match[0] for match in index.matches(text)] == [1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(text)
