from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from kwhflow.llm.personal_data import personal_data, redact


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected_base(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, valid) in enumerate(kinds)
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


# Names, numbers and addresses made up for these tests.
PARTS = ["a.b@c.de", "x@y", "é", "@", "me@mail0.example.com_you@q.org", "1.2.3.4", "256.1.1.1", "001.02.3.255.9", "4111 1111 1111 1111",
         "4111-1111-1111-1112", "+1 (415) 555-7209", "+49 30 123", "++12", " ", "😀", ".", "79927398713", "1219538112535716", "+", "(", "7",
         "GB82 WEST 1234 5698 7654 32", "\n", "-"]


def test_same_spans_as_plain_patterns(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) + rng.choice(["", " ", ", "]) for _ in range(rng.randint(1, 25))) for _ in range(500)]
    texts += [None, "", "9" * 2000, "a" * 2000 + "@", "1 " * 2000, "me@x.org " * 3000]
    frame = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)] + [(0, texts[0], [1])],
                                  "doc_id long, text string, found array<int>")
    got = personal_data(frame).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        base = expected_base(texts[row.doc_id] or "")
        spans = row.spans.split(",") if row.spans else []
        assert [s for s in spans if not s.startswith("iban")] == base
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(kind) for s in base) for kind in ("email", "ip", "card", "phone")]
        assert len(row.scores) == len(spans)
    assert personal_data(frame.limit(0)).count() == 0


def test_very_long_runs_take_linear_time(spark):
    texts = ["9" * 1_000_000, "a" * 1_000_000 + "@", "1 " * 500_000, "a" * 1_000_000 + "@b.org", "+" * 1_000_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in personal_data(frame).orderBy("doc_id").collect()] == ["", "", "", "email:0:1000006", ""]


def test_accounts_are_found_whatever_stands_next_to_them(spark):
    # Accounts from public examples of the format.
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "SE45 5000 0000 0583 9825 7466",
                "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", "DE89370400440532013000", "MT84MALT011000012345MTLCAST001S"]
    after = ["", " BIC CAIXESBB", " 2024-01-05", " EUR 100", " X", "BIC", ", 12"]
    before = ["", "to ", "REF AB13 ", "BE12 "]
    texts = [(f"{b}{account}{a}", f"iban:{len(b)}:{len(b + account)}") for account in accounts for a in after for b in before]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    for row in personal_data(frame).collect():
        assert [s for s in row.spans.split(",") if s.startswith("iban")] == [texts[row.doc_id][1]], texts[row.doc_id]


def test_accounts_context_and_redaction(spark):
    texts = {1: "Pay to GB82 WEST 1234 5698 7654 32 now", 2: "GB82 WEST 1234 5698 7654 33", 3: "call +1 (415) 555-7209!",
             4: "née a@b.org, c@d.org.", 5: "plain", 6: None}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data(frame).collect()}
    assert found[1].spans == "iban:7:34" and found[2].spans == ""
    assert found[3].scores == [0.8]
    assert {r.doc_id: r.text for r in redact(frame).collect()} == {
        1: "Pay to <iban> now", 2: texts[2], 3: "call <phone>!", 4: "née <email>, <email>.", 5: "plain", 6: None}


def test_overlaps_and_places_in_long_texts_are_redacted(spark):
    # The addresses and numbers are made up for this test.
    filler = "é😀\n" * 700
    texts = {1: f"{filler}a@b.org{filler}", 2: filler[:512] + "a@b.org" + filler[:505] + "c@d.org", 3: "a@b.org" * 2 + filler,
             4: "+1.22.33.44.5555 x", 5: "".join(f"user{i}@example.org;" for i in range(3000)), 6: "", 7: f"{filler[:505]}a@b.org"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = {r.doc_id: [s.split(":") for s in r.spans.split(",") if s] for r in personal_data(frame).collect()}
    for row in redact(frame).collect():
        expected, at = "", 0
        for kind, start, end in spans[row.doc_id]:
            if int(start) >= at:
                expected += texts[row.doc_id][at:int(start)] + f"<{kind}>"
            at = max(at, int(end))
        assert row.text == expected + texts[row.doc_id][at:], row.doc_id


def test_long_contact_lists_are_redacted_in_linear_time(spark):
    frame = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(150_000)), lambda i: F.concat(
        F.lit("user"), i, F.lit("@example.org"))), "\n").alias("text"))
    started = time.monotonic()
    assert redact(frame).select(F.sha2("text", 256)).first()[0] == hashlib.sha256(b"\n".join([b"<email>"] * 150_000)).hexdigest()
    assert time.monotonic() - started < 60
