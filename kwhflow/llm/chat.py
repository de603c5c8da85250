"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: a text with all turns before it as context,
of which only its reply is trained on.

A turn reads `### role:`, a new line, its text and `</turn>`. Backslashes, `#` and `<` in a text are
written as codes that begin with a backslash, so texts never hold a marker and are restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhflow.llm.arrays import let, running_totals

END = "</turn>\n"
TRAINED_ROLE = "assistant"


# Characters of the markers, and what stands for them in texts; the backslash comes first.
ESCAPES = {"\\": "\\b", "<": "\\l", "#": "\\h", ":": "\\c"}


def escaped(text: Column, characters: str = "\\<#") -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(ESCAPES[character]))
    return text


def unescaped(text: Column) -> Column:
    for character, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end, rest): one row per assistant turn of (conv_id, turn, role, text) rows.

    `text` holds the turns up to and with that one; `loss_start` and `loss_end` bound its reply there, in characters
    from 0. Turns after the last reply are in no example: the last row of a conversation has them as `rest`, which is
    null elsewhere. A conversation without replies has one row, with an empty text and no bounds. Null texts and roles
    are empty. Turns with the same number are ordered by role and text, and repeated rows stay repeated.
    """
    header = F.concat(F.lit("### "), escaped(F.coalesce("role", F.lit("")), "\\<#:"), F.lit(":\n"))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), header.alias("header"),
                    escaped(F.coalesce("text", F.lit(""))).alias("body"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = F.transform("turns", lambda t: F.concat(t["header"], t["body"], F.lit(END)))
    lengths = F.transform("turns", lambda t: F.length(t["header"]) + F.length(t["body"]) + len(END)).cast("array<long>")
    spans = let(running_totals(lengths), lambda ends: F.transform("turns", lambda t, i: F.struct(
        (t["role"] == TRAINED_ROLE).alias("trained"), F.get(ends, i).alias("chars"), F.length(t["body"]).alias("reply"))))
    whole = ordered.select("conv_id", F.array_join(parts, "").alias("whole"),
                           F.filter(spans, lambda s: s["trained"]).alias("spans"))
    # The texts are cut after the rows are dealt out, so that a long conversation never holds all its examples at once.
    chars, last = F.coalesce("s.chars", F.lit(0)).cast("int"), F.coalesce(F.col("example") == F.col("n") - 1, F.lit(True))
    return whole.select("conv_id", "whole", F.size("spans").alias("n"), F.posexplode_outer("spans").alias("example", "s")).select(
        "conv_id", "example", F.substring("whole", F.lit(1), chars).alias("text"),
        (F.col("s.chars") - len(END) - F.col("s.reply")).alias("loss_start"), (F.col("s.chars") - len(END)).alias("loss_end"),
        F.when(last, F.substring("whole", chars + 1, F.length("whole"))).alias("rest"))


def examples(formatted: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end): the examples to train on, without what follows the last reply."""
    return formatted.where(F.col("example").isNotNull()).drop("rest")


def parsed_turns(text: Column) -> Column:
    """The (role, text) of every turn, restored from a formatted text."""
    parts = F.filter(F.split(text, END), lambda part: part != "")

    def turn(part: Column) -> Column:
        colon = F.instr(part, ":")
        return F.struct(unescaped(F.substring(part, F.lit(len("### ") + 1), colon - len("### :"))).alias("role"),
                        unescaped(F.substring(part, colon + len(":\n"), F.length(part))).alias("text"))

    return F.transform(parts, turn)


def formatting_digest(formatted: DataFrame) -> DataFrame:
    """One row per conversation with lengths and SHA-256 digests of what its examples restore to."""
    start, end = F.col("loss_start").cast("int"), F.col("loss_end").cast("int")
    reply = F.struct("example", unescaped(F.substring("text", start + 1, end - start)).alias("text"))
    whole = F.transform(parsed_turns(F.concat("text", "rest")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    # Each example is reduced to its reply before the shuffle; only the last row of a conversation stands for all turns.
    read = formatted.withColumn("turns", whole).select(
        "conv_id", F.when(F.col("example").isNotNull(), reply).alias("reply"), F.length("text").alias("chars"),
        F.when(F.col("rest").isNotNull(), F.size("turns")).alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"))
    trained = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return (read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), trained.alias("trained"),
        F.sum("chars").alias("formatted_chars"), F.count("reply").alias("n_examples"))
        .select("conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
                F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars", "n_examples"))
