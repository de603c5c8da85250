"""Language identification with a bit-sliced Bloom filter of n-grams.

Every row of the filter is a bit mask with one bit per language, in as many words as that takes. An n-gram addresses a few rows;
the AND of their masks names all languages that contain it, at once. A text's language is the one
that contains most of its n-grams, after taking away the hits that its column's fill makes by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwhflow.llm.frames import batches_of, documents_of, map_batches

UNDETERMINED = "und"
GRAM_BYTES = 4
BLOCK = 1 << 20  # bytes of a text whose n-grams are in memory at once
BITS_PER_GRAM = 8
# Odd multipliers of the hash functions that address the rows.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

_ONLY_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def grams(text: bytes) -> Iterator[np.ndarray]:
    """The n-grams of the lower-case text as integers, block by block; other ASCII characters are spaces."""
    data = np.frombuffer(text.decode().lower().encode().translate(_ONLY_LETTERS), np.uint8)
    for start in range(0, len(data) - GRAM_BYTES + 1, BLOCK):
        part = data[start:start + BLOCK + GRAM_BYTES - 1].astype(np.uint32)
        n = len(part) - GRAM_BYTES + 1
        yield part[:n] | part[1:n + 1] << 8 | part[2:n + 2] << 16 | part[3:n + 3] << 24


@dataclass(frozen=True)
class LanguageFilter:
    """The filter: `masks[w, a]` is word `w` of the mask at address `a`, with the languages from `w` times
    its bits on; `chance` is each language's rate of false hits.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    chance: np.ndarray

    @staticmethod
    def rows_of(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
        shift = np.uint64(64 - (size.bit_length() - 1))
        for multiplier in MULTIPLIERS:
            yield values.astype(np.uint64) * np.uint64(multiplier) >> shift

    @classmethod
    def build(cls, known: dict[str, np.ndarray]) -> LanguageFilter:
        """From the n-grams of each language. More than 64 languages take several words per mask."""
        languages = tuple(sorted(known))
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64)
                    if np.iinfo(t).bits >= min(len(languages), 64))
        bits = np.iinfo(kind).bits
        most = max((len(g) for g in known.values()), default=0)
        size = 1 << max(10, (BITS_PER_GRAM * most).bit_length())
        masks = np.zeros((-(-len(languages) // bits), size), kind)
        for i, language in enumerate(languages):
            for rows in cls.rows_of(known[language], size):
                masks[i // bits, np.unique(rows)] |= kind(1 << i % bits)
        fill = np.array([np.count_nonzero(masks[i // bits] & kind(1 << i % bits)) for i in range(len(languages))]) / size
        return cls(languages, masks, fill ** len(MULTIPLIERS))

    def identify(self, text: bytes) -> tuple[str, float]:
        """(language, share of the n-grams that it contains); ties go to the first name."""
        if not self.languages or not any(map(str.isalpha, text.decode())):
            return UNDETERMINED, 0.0
        total, hits = 0, np.zeros(len(self.languages))
        kind, bits = self.masks.dtype.type, 8 * self.masks.itemsize
        for values in grams(b" " + text + b"   "):
            addresses = list(self.rows_of(values, self.masks.shape[1]))
            total += len(values)
            for first, masks in zip(range(0, len(hits), bits), self.masks):
                found = reduce(np.bitwise_and, (masks[rows] for rows in addresses))
                hits[first:first + bits] += [np.count_nonzero(found & kind(1 << bit))
                                             for bit in range(min(bits, len(hits) - first))]
        share = np.clip((hits / total - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def learn_languages(labelled: DataFrame, texts_per_language: int = 4000, least_share: float = 1e-5) -> LanguageFilter:
    """Learn from (text, lang); rows with a null in either are left out.

    About `texts_per_language` texts of each language are read, chosen by a hash of the text, or all
    if there are fewer. An n-gram belongs to a language if it makes up `least_share` of the language's
    n-grams, so no language has more than 1 / `least_share` of them.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return LanguageFilter.build({})
    parts = F.create_map(*(F.lit(v) for lang, n in counts for v in (lang, min(1.0, texts_per_language / n))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < parts[F.col("lang")] * 1_000_000)
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_language.setdefault(lang, []).extend(grams(text.encode()))
            for lang, found in by_language.items():
                values, n = np.unique(np.concatenate(found or [np.empty(0, np.uint32)]), return_counts=True)
                yield from zip([lang] * len(values), values.tolist(), n.tolist())

    totals = (sample.mapInArrow(lambda b: batches_of(count(b), schema, 1 << 16), "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    sums = totals.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = (totals.join(F.broadcast(sums), "lang").where(F.col("n") >= least_share * F.col("total"))
                .groupBy("lang").agg(F.collect_list("gram").alias("grams")))
    return LanguageFilter.build({r.lang: np.array(r.grams, np.uint32) for r in frequent.collect()})


def identify_languages(documents: DataFrame, languages: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    A text that is null or has no letter, or a filter without languages, gives `und` and 0.
    Repeated rows come back repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in documents_of(batch):
            yield doc_id, *shared.value.identify(text)

    return map_batches(documents, rows, "doc_id long, lang_pred string, score double")
