from __future__ import annotations

import random
import re

from kwhflow.llm.repetition import RepetitionRules, longest_repeats, repetition_report


def brute(words: list[str]) -> list[int]:
    def common(i: int, j: int) -> int:
        k = 0
        while max(i, j) + k < len(words) and words[i + k] == words[j + k]:
            k += 1
        return k
    return [max((common(i, j) for j in range(len(words)) if j != i), default=0) for i in range(len(words))]


def test_longest_repeats_equal_all_pairs():
    import numpy as np
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 8, 40, 90]:
        for letters in (1, 2, 5, 40):
            words = [str(rng.randrange(letters)) for _ in range(n)]
            ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
            assert longest_repeats(np.array([ids[w] for w in words], int)).tolist() == brute(words)


def expected_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_report_counts_and_verdicts(spark):
    fresh = " ".join(f"w{i}" for i in range(400))
    passage = " ".join(f"p{i}" for i in range(120))
    texts = [None, "", " \n\t", "née à#b | <x>\n\nnée à#b | <x>\n née à#b | <x>", "a b \x1c c\x85", fresh,
             "spam ham eggs " * 100, f"{passage} {fresh} {passage}", f"{fresh}\n{fresh[:40]}\n{fresh[:40]}", "x" * 300_000]
    rows = [(i, t, 0, True) for i, t in enumerate(texts)] + [(5, fresh, 0, True)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words int, kept boolean")
    got = repetition_report(frame).collect()
    assert len(got) == len(rows)
    for row in got:
        counts = expected_counts(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {5, 8}
    long_repeat = next(r for r in got if r.doc_id == 7)
    assert (long_repeat.base_failed, long_repeat.longest_repeat, long_repeat.n_covered_words) == (False, 120, 240)
    assert repetition_report(frame.limit(0), RepetitionRules()).count() == 0
