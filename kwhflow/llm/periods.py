"""Passages that repeat back to back, such as a menu or a sentence pasted again and again.

A dictionary of basic factors names every passage of 1, 2, 4, ... words so that equal passages have
equal names. For each length the next occurrence of a passage within that length proposes a period.
Places in a row with the same proposal are an arithmetic progression: together they are one run, at
its full extent. Every period is looked for at one length only, the next power of two, where no
shorter period can hide it, so no run is found twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kwhflow.llm.frames import documents_of, map_batches

MIN_WORDS = 6
MIN_REPEATS = 4

RUNS = "array<struct<start:long,length:long,period:long>>"


def word_codes(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    codes: dict[bytes, int] = {}
    return np.fromiter((codes.setdefault(word, len(codes)) for word in words), np.int64, len(words))


def _progressions(at: np.ndarray, gap: np.ndarray, span: int) -> np.ndarray:
    """(start, length, period) of each stretch of neighbouring places with the same gap."""
    order = np.argsort(at)
    at, gap = at[order], gap[order]
    first = np.append(True, (np.diff(at) != 1) | (np.diff(gap) != 0))
    last = np.append(first[1:], True)
    return np.stack([at[first], at[last] - at[first] + span + gap[first], gap[first]], axis=1)


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """(start, length, period) of all maximal runs by start, then period.

    A run has `min_words` words and `min_repeats` periods at least, three or more. Only passages that
    occur twice are named at the next length, so ordinary text costs little more than one sort.
    """
    n, span, found = len(codes), 1, []
    names, at = codes, np.arange(n)
    while len(at) and span < 2 * n // min_repeats + 1:
        order = np.argsort(names, kind="stable")
        ordered, place = names[order], at[order]
        same = ordered[1:] == ordered[:-1]
        here, gap = place[:-1][same], np.diff(place)[same]
        near = (gap <= span) & (2 * gap > span)
        if near.any():
            found.append(_progressions(here[near], gap[near], span))
        twice = np.append(same, False) | np.append(False, same)
        whole = np.full(n + span, -1)
        whole[place[twice]] = np.cumsum(np.append(0, ~same))[twice]
        at = np.flatnonzero((whole[:n] >= 0) & (whole[span:] >= 0))
        names, span = whole[at] * (n + 1) + whole[at + span], span * 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words, of each run only the first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    Words are separated by ASCII white space and compared exactly; places count words from 0.
    `collapsed` is the text with one space between words and each run cut to its first period. A null
    or blank text has no runs and collapses to an empty one. A repeated row comes back repeated.
    """
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in documents_of(batch):
            words = text.split()
            runs = find_runs(word_codes(words), min_words, min_repeats)
            kept = without_repeats(words, runs) if len(runs) else words
            yield doc_id, list(map(tuple, runs.tolist())), b" ".join(kept).decode()

    return map_batches(documents, rows, f"doc_id long, runs {RUNS}, collapsed string")
