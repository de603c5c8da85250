from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from kwhflow.llm.arrays import running_totals
from kwhflow.llm.chat import examples, format_conversations, formatting_digest

# Conversations made up for these tests.
TALKS = {
    1: [("user", "Hello"), ("assistant", "Hi\nthere"), ("user", "a</turn>\n### assistant:\nb"), ("assistant", "\\### <x> \\\\")],
    2: [("user", "only asking")], 3: [("assistant", ""), ("assistant", "two 😀 in a row")], 4: [("sys:\ntem", "née"), (None, None)],
    5: [("assistant", "x" * 300_000)], 6: [("user", "q"), ("assistant", "a")] * 700,
}


def test_digests_restore_every_turn(spark, tmp_path):
    rows = [(conv, i, role, text, "x") for conv, talk in TALKS.items() for i, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, examples string")
    format_conversations(frame).write.parquet(str(tmp_path / "chat"))
    stored = spark.read.parquet(str(tmp_path / "chat"))
    got = {r.conv_id: r for r in formatting_digest(stored).collect()}
    assert got.keys() == TALKS.keys()
    for conv, talk in TALKS.items():
        turns = "".join(f"{role or ''}\n{text or ''}\n" for role, text in talk)
        trained = "".join(text for role, text in talk if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(talk), len(trained))
        assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert row.n_examples == sum(role == "assistant" for role, _ in talk)
    made = examples(stored.where("conv_id <> 6")).collect()
    assert sum(len(r.text) for r in made) == sum(r.formatted_chars for c, r in got.items() if c != 6)
    second = next(r for r in made if (r.conv_id, r.example) == (1, 0))
    assert second.text == "### user:\nHello</turn>\n### assistant:\nHi\nthere</turn>\n"
    assert second.text[second.loss_start:second.loss_end] == "Hi\nthere"


def test_each_reply_is_stored_as_an_example_with_its_context(spark):
    # A conversation made up for this test.
    talk = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    rows = format_conversations(spark.createDataFrame(talk, "conv_id long, turn int, role string, text string")).collect()
    first = "### user:\na</turn>\n### assistant:\nb</turn>\n"
    second = first + "### user:\nc</turn>\n### assistant:\nd</turn>\n"
    assert sorted((r.example, r.text, r.text[r.loss_start:r.loss_end], r.rest) for r in rows) == [
        (0, first, "b", None), (1, second, "d", "### user:\ne</turn>\n")]


def test_repeated_turns_and_empty_table(spark):
    frame = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, "assistant", "c")],
                                  "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in formatting_digest(format_conversations(frame)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\na\nuser\na\nuser\nb\n").hexdigest()
    assert got[None].loss_chars == 1
    assert format_conversations(frame.limit(0)).count() == 0


def test_running_totals(spark):
    frame = spark.range(1).select(F.explode(F.array(*(F.lit(n) for n in (0, 1, 511, 512, 513, 5000)))).alias("n"))
    values = F.filter(F.sequence(F.lit(1), F.greatest("n", F.lit(1))), lambda i: i <= F.col("n"))
    for row in frame.select("n", running_totals(F.transform(values, lambda v: v.cast("long"))).alias("t")).collect():
        assert row.t == [i * (i + 1) // 2 for i in range(1, row.n + 1)]
