"""Quality rules: texts that repeat themselves, found with a suffix array over their words.

The suffix array of a text's words puts equal continuations side by side; the longest
common prefix (LCP) of neighbours gives, for each word, how long a passage starting there
occurs somewhere else in the text too. Those passages are the members of the LCP intervals;
the ones that cannot be extended to the left are the text's maximal repeated passages.
Their union says how much of the text is repetition, the longest says how bad the worst is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kwhflow.llm.frames import documents_of, keep_texts, map_batches

SYMBOLS = b"#*$%&|<>"
WINDOW = 3  # words of the windows that count as repeated words

# The ASCII white space that separates words, and the bytes that continue a UTF-8 character.
_SPACES = b" \t\n\x0b\x0c\r"
_NOT_CHARACTERS = _SPACES + bytes(range(0x80, 0xC0))

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_repeats long, n_covered_words long, longest_repeat long, "
          "base_failed boolean, kept boolean")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the verdict. Passages under `min_repeat` words are ordinary phrasing."""

    min_words: int = 50
    max_repeat_words_percent: int = 50
    min_repeat: int = 8
    max_covered_percent: int = 30
    max_longest_repeat: int = 100


def longest_repeats(codes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that occurs elsewhere too.

    Sorts the suffixes by doubling: ranks of 1, 2, 4, ... words until all differ. The ranks of
    every step are kept, as they also give the common prefix of two neighbours by halving.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, np.int64)
    rank, span, steps = codes.astype(np.int64), 1, []
    classes = int(rank.max()) + 1
    while classes < n:
        steps.append(np.append(rank, -1).astype(np.int32))
        key = rank * (n + 1)
        key[:-span] += rank[span:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.empty(n, np.int64)
        new[0] = 0
        np.cumsum(ordered[1:] != ordered[:-1], out=new[1:])
        rank = np.empty(n, np.int64)
        rank[order] = new
        classes, span = int(new[-1]) + 1, span * 2
    if not steps:
        return np.zeros(n, np.int64)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    for step in reversed(steps):
        span //= 2
        equal = (step[left] == step[right]) * span
        left += equal
        right += equal
    common = left - suffixes[:-1]
    found = np.zeros(n, np.int64)
    found[suffixes[:-1]] = common
    found[suffixes[1:]] = np.maximum(found[suffixes[1:]], common)
    return found


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> int:
    """Number of positions under the union of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def maximal_repeats(found: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, lengths) of the repeated passages that do not extend further to the left."""
    extends = np.zeros(len(found), bool)
    extends[1:] = found[:-1] == found[1:] + 1
    starts = np.flatnonzero((found >= least) & ~extends)
    return starts, found[starts]


def measure(text: bytes, rules: RepetitionRules) -> tuple:
    """All columns of SCHEMA after doc_id, for one UTF-8 text."""
    words = text.split()
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: dict[bytes, int] = {}
    found = longest_repeats(np.array([seen.setdefault(w, len(seen)) for w in words], np.int64))
    windows = np.flatnonzero(found >= WINDOW)
    repeat_words = covered(windows, np.full(len(windows), WINDOW), n) if len(windows) else 0
    starts, lengths = maximal_repeats(found, rules.min_repeat)
    in_repeats = covered(starts, lengths, n) if len(starts) else 0
    longest = int(found.max()) if n else 0
    base_failed = n < rules.min_words or 100 * repeat_words > rules.max_repeat_words_percent * n
    kept = (not base_failed and 100 * in_repeats <= rules.max_covered_percent * n
            and longest <= rules.max_longest_repeat)
    return (n, len(text.translate(None, _NOT_CHARACTERS)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeat_words, len(starts), in_repeats, longest, base_failed, kept)


def repetition_report(documents: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row per document with its counts and the verdict `kept`.

    A null or empty text has no words and fails the minimum length. Repeated rows and equal
    texts are judged alike, each on its own. Columns besides doc_id and text are not read.
    """
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in documents_of(batch):
            yield (doc_id, *measure(text, rules))

    return map_batches(documents, rows, SCHEMA)


def without_repetition(documents: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The documents that pass the rules."""
    return keep_texts(documents, lambda text: measure(text, rules)[-1])
