"""Spelling variants: words that differ in one letter, grouped under the most frequent form.

Letters are reduced to a few symbols, which turns a large vocabulary into a small one. Of each
reduced word the neighbours at one edit are generated and joined with the reduced vocabulary; words
at one edit always reduce to equal or neighbouring ones. The original words then decide.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LETTERS = 5
MIN_COUNT = 3
SYMBOLS = "abcdef"
LETTERS = ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
WORD = "[A-Za-zÀ-ÿ]+"


def lower_words(text: Column) -> Column:
    """The runs of Latin letters of a text; only A-Z are lower-cased."""
    return F.regexp_extract_all(F.translate(text.cast("string"), ascii_uppercase, ascii_lowercase), F.lit(WORD), 0)


def vocabulary(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often each word of at least `min_letters` occurs, if at least `min_count` times."""
    words = documents.select(F.explode(lower_words(F.col("text"))).alias("word"))
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _neighbourhood(word: Column) -> Column:
    """A reduced word, and all that one deletion or one higher symbol makes of it.

    The other half of the neighbourhood, insertions and lower symbols, is this half seen from the neighbour.
    """
    places = F.sequence(F.lit(1), F.length(word))
    symbols = F.array(*map(F.lit, SYMBOLS))

    def before(i: Column) -> Column:
        return word.substr(F.lit(1), i - 1)

    def after(i: Column) -> Column:
        return word.substr(i + 1, F.length(word))

    deleted = F.transform(places, lambda i: F.concat(before(i), after(i)))
    replaced = F.transform(places, lambda i: F.transform(
        F.filter(symbols, lambda s: s > word.substr(i, F.lit(1))), lambda s: F.concat(before(i), s, after(i))))
    return F.array_distinct(F.concat(F.array(word), deleted, F.flatten(replaced)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every ordered pair of `words` (word, n) that differ in one letter."""
    symbols = "".join(SYMBOLS[ord(letter) % len(SYMBOLS)] for letter in LETTERS)
    reduced = words.select("word", "n", F.translate("word", LETTERS, symbols).alias("reduced"))
    shapes = reduced.select("reduced").distinct()
    alike = shapes.select("reduced", F.explode(_neighbourhood(F.col("reduced"))).alias("near")).join(
        shapes.select(F.col("reduced").alias("near")), "near")
    others = reduced.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("reduced").alias("near"))
    once = ((F.levenshtein("word", "other", 1) == 1)
            & ((F.col("reduced") != F.col("near")) | (F.col("word") < F.col("other"))))
    pairs = alike.join(reduced, "reduced").join(others, "near").where(once)
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following `form` from each word ends.

    Every round doubles the steps taken. A form occurs at least twice as often as its word, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").checkpoint()
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the vocabulary.

    `form` is the most frequent word at one inserted, deleted or replaced letter, of equally frequent
    ones the first in code-point order, if it occurs at least twice as often; else null. `root` is where
    the forms lead. Null and empty texts have no words; a repeated row counts again.
    """
    words = vocabulary(documents, min_letters, min_count).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("top"))
    frequent = -F.col("top.rank") >= 2 * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("top.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("top.rank")).alias("form_n")).checkpoint()
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
