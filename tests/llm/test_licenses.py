from __future__ import annotations

import re

from kwhflow.llm.license_texts import NOTICES, PHRASES
from kwhflow.llm.licenses import license_report, notices_in


def expected_base(text: str | None) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_report_of_phrases_and_notices(spark):
    filler = " ".join(f"Word{i}" for i in range(50))
    changed = NOTICES["bsd"][0].split()
    changed[20:20] = ["indeed", "surely"]
    texts = {
        1: f"{filler}\nReleased under the MIT License. CC-BY-NC, cc by nc by nc", 2: None, 3: "", 4: "\x00 ... É_é x",
        5: f"{filler} {' '.join(changed).upper()} {filler}", 6: " ".join(NOTICES["gpl"][0].split()[:12]),
        7: "Apache License, Version 2.0. " * 3, 8: "under the-mit_license", 9: f"{NOTICES['isc'][0]} " * 2,
        10: "a b c d " * 100_000, 11: "apache license version 20"}
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(7, texts[7], "x")],
                                  "doc_id long, text string, labels string").repartition(3)
    got = license_report(frame).collect()
    assert len(got) == 12
    for row in got:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected_base(texts[row.doc_id])
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    labels = {r.doc_id: r.labels for r in got}
    assert labels == {1: "cc-by-nc,mit", 2: "", 3: "", 4: "", 5: "bsd", 6: "", 7: "apache-2", 8: "mit", 9: "isc",
                      10: "", 11: ""}
    spans = {(r.doc_id, r.first_word, r.n_words) for r in notices_in(frame).where("label = 'bsd'").collect()}
    assert spans == {(5, 50, len(re.findall(r"\w+", " ".join(changed))))}
    assert license_report(frame.limit(0)).count() == 0
