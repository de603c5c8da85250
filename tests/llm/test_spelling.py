from __future__ import annotations

import random
from collections import Counter

from kwhflow.llm import spelling
from kwhflow.session import shared_root


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        best = near[0] if near and -near[0][0] >= 2 * n else None
        forms[word] = best and best[1]
        rows[word] = (n, len(near), best and -best[0])
    found = set()
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, *row))
    return found


def test_forms_are_those_of_comparing_all_words(spark):
    shared_root(spark)
    rng = random.Random(5)
    letters = "abeéÿ"
    words = ["".join(rng.choices(letters, k=rng.randint(5, 7))) for _ in range(150)] + ["aaaaa", "aaaaaa", "Aaaaaaa"]
    # Made-up texts: the words in random order, with digits and signs between them.
    tokens = [word for word in words for _ in range(rng.choice((1, 2, 3, 4, 6, 12, 30)))]
    tokens += ["zazaza"] * 3 + ["zazaze"] * 7 + ["zazeze"] * 15 + ["zezeze"] * 40
    rng.shuffle(tokens)
    texts = [rng.choice((" ", "7", "-", "\n")).join(tokens[i:i + 50]) for i in range(0, len(tokens), 50)] + [None, "", "ÀÉÎÕÜ " * 3]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    counts = {w: n for w, n in Counter([t.replace("A", "a") for t in tokens] + ["ÀÉÎÕÜ"] * 3).items() if n >= 3}
    found = {tuple(r) for r in spelling.spelling_variants(frame).collect()}
    assert found == brute_force(counts)
    assert any(row[1] and row[1] != row[2] for row in found)
    assert spelling.spelling_variants(frame.limit(0)).collect() == []
