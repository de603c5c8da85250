from __future__ import annotations

import random

import pytest

from kwhflow.llm import periods


def brute_force(words: list[bytes], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, if no shorter period holds all of it."""
    n, found = len(words), []
    for q in range(1, n // min_repeats + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            stretch = words[start:end + q]
            smallest = next(p for p in range(1, q + 1) if stretch[p:] == stretch[:-p])
            if end > start and smallest == q and len(stretch) >= max(min_words, min_repeats * q):
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_runs_are_those_of_trying_every_period(min_repeats):
    rng = random.Random(min_repeats)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at, size = rng.randrange(len(words) + 1), rng.randrange(1, 12)
            words[at:at] = (words[at:at + size] * rng.randrange(2, 7))[:rng.randrange(60)]
        found = periods.find_runs(periods.word_codes(words), 6, min_repeats)
        assert list(map(tuple, found.tolist())) == brute_force(words, 6, min_repeats)


def test_texts_are_cut_to_the_first_period(spark):
    rows = [(1, "go  a b a b a b a b a end"), (1, "go  a b a b a b a b a end"), (2, None), (None, " \n"), (3, "la " * 100000),
            (4, "a b a b a b")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs long")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periods.periodic_runs(frame).collect()]
    assert found == [(1, [(1, 9, 2)], "go a b end")] * 2 + [(2, [], ""), (None, [], ""), (3, [(0, 100000, 1)], "la"),
                                                          (4, [], "a b a b a b")]
    assert periods.periodic_runs(frame.limit(0)).collect() == []
