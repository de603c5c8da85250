"""Secrets in texts: fixed patterns, and a conditional random field that knows their surroundings.

The field labels each word as the begin of a secret, inside or outside of one, from the word's shape,
the words next to it and what kind of file it stands in. It learns from places where a pattern names a
secret, so that it also finds secrets that stand in such places but have no such form.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kwhflow.llm.crf import BEGIN, INSIDE, LABELS, OUTSIDE, Crf
from kwhflow.llm.frames import documents_of, map_batches

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "secret")  # the last is the model's

WORD = re.compile(rb"[^ \t\n\x0b\x0c\r]+")
VALUE = re.compile(rb"[A-Za-z0-9+/_.=-]*[A-Za-z0-9]")
SIZE = 1 << 14  # hashed features
SHAPE = 6  # features of a word's own shape
NEAR = 5  # words on each side of a secret that a training sequence has
# The secret within a marked word: what follows a name and its sign, without quotes and brackets around it.
SECRET = re.compile(rb"""(?s)["'`(\[{<]*(?:[A-Za-z0-9_.-]+["']?[:=]+(?=["'`(\[{<]*[A-Za-z0-9]))?["'`(\[{<]*(.*?)["'`)\]}>,;]*$""")
CACHED_WORDS = 400_000
PLAIN = len(KINDS)  # the kind of a place in a text without a secret
PLAIN_PART = 10  # of the texts without a secret, one in so many can give a training sequence

_HEX_RUNS = bytes(0x78 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))
_NAMES = re.compile(rb"passw|secret|token|api_?key", re.I)
_LOWER_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_KINDS_OF_BYTES = bytes(0x61 if b >= 0x80 or chr(b).isalpha() else 0x30 if chr(b).isdigit() else 0x2E for b in range(256))
_CONTINUES = bytes(range(0x80, 0xC0))


def base_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of all pattern matches, in bytes."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _LOWER_NAMES):  # many times faster than a pattern that ignores case
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if b"x" * 24 in text.translate(_HEX_RUNS):
        found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found)


def _hashed(*names: str) -> list[int]:
    return [crc32(name.encode()) % SIZE for name in names]


def plain_class(word: bytes) -> str | None:
    """Length and case of a word of letters between signs; None for any other word."""
    letters = word.translate(_KINDS_OF_BYTES).strip(b".")
    if letters and not letters.strip(b"a") and len(letters) < 24 and not _NAMES.search(word):
        return f"plain{len(letters).bit_length()}{word.isupper()}"
    return None


def word_features(word: bytes) -> list[int]:
    """Shape of a word: its length, its kinds of characters, how often they alternate, how many differ."""
    if plain := plain_class(word):
        return _hashed(plain) + [SIZE] * (SHAPE - 1)
    value = max(VALUE.findall(word), key=len, default=b"") or word
    kinds = value.translate(_KINDS_OF_BYTES)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    digits = kinds.count(b"0")
    return _hashed(f"length{len(value) // 6}", f"changes{min(changes, 40) // 3}", f"digits{6 * digits // len(value)}",
                   f"variety{len(set(value)) // 4}", f"hex{not value.strip(b'0123456789abcdef')}",
                   f"mixed{value != value.lower() and value != value.upper()}")


def neighbour_feature(word: bytes) -> int:
    """A neighbour by its class where it is a plain word, else by its signs or the name that it holds."""
    name = _NAMES.search(word)
    text = plain_class(word) or (f"name{name[0].lower()!r}" if name else f"other{word[:3].translate(_KINDS_OF_BYTES)!r}"
                                 if len(word) > 2 else f"signs{word!r}")
    return _hashed(text)[0]


def file_features(text: bytes) -> list[int]:
    """What kind of file a text is: how dense in signs of code and digits, and whether in short lines."""
    n = len(text) + 1
    return _hashed(f"signs{(1000 * sum(text.count(s) for s in (b'=', b'{', b';', b'(')) // n).bit_length()}",
                   f"lines{(1000 * text.count(b'\n') // n).bit_length()}")


OFFSETS = (-3, -2, -1, 1, 2)  # neighbours that count, by their place


@dataclass
class SecretModel:
    """The trained field, with the scores that a word gives itself and its neighbours."""

    crf: Crf
    known: dict[bytes, int] = field(default_factory=dict)
    plain: dict[str, int] = field(default_factory=dict)
    table: list[np.ndarray] = field(default_factory=list)

    def _row(self, word: bytes) -> int:
        """The word's row of the table; plain words of one class share theirs."""
        plain = plain_class(word)
        if (row := self.plain.get(plain)) is None:
            weights, near = self.crf.weights, neighbour_feature(word)
            row = len(self.table)
            self.table.append(np.array([weights[word_features(word)].sum(axis=0),
                                        *(weights[(near + 7919 * offset) % SIZE] for offset in OFFSETS)]))
            if plain:
                self.plain[plain] = row
        return row

    def spans(self, text: bytes) -> list[tuple[int, int]]:
        """(start, end) in bytes of the secrets that the field finds."""
        words = text.split()
        if not words:
            return []
        known = self.known
        new = set(words).difference(known)
        if len(known) + len(new) > CACHED_WORDS:
            known.clear(), self.plain.clear(), self.table.clear()
            new = set(words)
        for word in new:
            known[word] = self._row(word)
        rows, places = np.unique(np.fromiter(map(known.__getitem__, words), np.int64, len(words)), return_inverse=True)
        table = np.array([self.table[row] for row in rows])
        scores = table[places, 0] + self.crf.weights[file_features(text)].sum(axis=0)
        for place, offset in enumerate(OFFSETS, 1):
            if offset < 0:
                scores[-offset:] += table[places[:offset], place]
            else:
                scores[:-offset] += table[places[offset:], place]
        labels = self.crf.decode(scores)
        if (labels == OUTSIDE).all():
            return []
        found: list[list[int]] = []
        for label, match, before in zip(labels, WORD.finditer(text), [OUTSIDE, *labels]):
            if label == OUTSIDE or not (value := SECRET.match(match[0]))[1]:
                continue
            start, end = match.start() + value.start(1), match.start() + value.end(1)
            if label == INSIDE and before != OUTSIDE and found:
                found[-1][1] = end
            else:
                found.append([start, end])
        return [(start, end) for start, end in found]


def training_places(text: bytes, base: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(kind, key, place) of each secret that a pattern names, else of the middle of some plain texts.

    The key is a hash of the text and the place, below 2^64, so that copies of a text share their keys.
    """
    if base:
        places = {secret: kind for _, kind, _, secret in reversed(base)}
    elif crc32(text) % PLAIN_PART or not text or text.isspace():
        return
    else:
        places = {len(text) // 2: PLAIN}
    whole = xxh64_intdigest(text)
    for place, kind in places.items():
        yield kind, xxh64_intdigest(place.to_bytes(8, "big"), whole), place


def training_sequences(text: bytes, parts: dict[int, float]) -> Iterator[tuple[int, list[list[int]], list[int]]]:
    """(key, features, labels) of the words around the text's training places, of each kind the part given."""
    base = base_spans(text)
    drawn = [(place, key) for kind, key, place in training_places(text, base) if key < parts.get(kind, 0) * 2**64]
    if not drawn:
        return
    matches = list(WORD.finditer(text))
    labels, ends = [OUTSIDE] * len(matches), [m.end() for m in matches]
    for _, _, end, secret in base:
        first = bisect_right(ends, secret)
        for i in range(first, bisect_left(ends, end) + 1):
            labels[i] = BEGIN if i == first else INSIDE
    whole = file_features(text)
    for centre, key in {min(bisect_right(ends, place), len(ends) - 1): key for place, key in drawn}.items():
        some = range(max(0, centre - NEAR), min(len(matches), centre + NEAR + 1))
        yield key - 2**63, [word_features(matches[i][0]) + whole + [
            (neighbour_feature(matches[i + o][0]) + 7919 * o) % SIZE if 0 <= i + o < len(matches) else SIZE
            for o in OFFSETS] for i in some], [labels[i] for i in some]


def learn_secrets(documents: DataFrame, most: int = 2000) -> SecretModel:
    """Train the field on about `most` places of each kind of pattern and as many without a secret.

    They are drawn by a hash from those of all documents, or all are taken if there are fewer, so rare
    secrets are learned from however many texts have none. Copies of a text count once. The words around
    a secret come a second time without the secret's own shape, so that the field also learns from the
    surroundings alone.
    """
    texts = documents.where("text is not null").select("doc_id", "text")

    def keys(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, text in documents_of(batch):
            yield from ((kind, key - 2**63) for kind, key, _ in training_places(text, base_spans(text)))

    counts = (map_batches(texts, keys, "kind int, key long").groupBy("kind")
              .agg(F.approx_count_distinct("key").alias("n")).collect())
    parts = {row.kind: min(1.0, most / max(1, row.n)) for row in counts}

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, text in documents_of(batch):
            yield from training_sequences(text, parts)

    sequences = sorted(map_batches(texts, rows, "key long, features array<array<int>>, labels array<int>")
                       .dropDuplicates(["key"]).collect(), key=lambda row: row.key)
    if not sequences:
        return SecretModel(Crf(np.zeros((SIZE + 1, LABELS)) + [0, 0, 100], np.zeros((LABELS, LABELS))))
    longest, width = 2 * NEAR + 1, len(sequences[0].features[0])
    features = np.full((len(sequences), longest, width), SIZE)  # the number after the last stands for none
    labels = np.full((len(sequences), longest), OUTSIDE)
    for i, row in enumerate(sequences):
        features[i, :len(row.labels)] = row.features
        labels[i, :len(row.labels)] = row.labels
    lengths = np.array([len(row.labels) for row in sequences])
    named = (labels != OUTSIDE).any(axis=1)
    shapeless = features[named]
    shapeless[..., :SHAPE][labels[named] != OUTSIDE] = SIZE
    return SecretModel(Crf.fit(np.concatenate([features, shapeless]), np.concatenate([labels, labels[named]]),
                               np.concatenate([lengths, lengths[named]]), SIZE + 1))


def secret_report(documents: DataFrame, model: SecretModel) -> DataFrame:
    """One row per document with its secrets.

    `n_assign`, `n_access` and `n_hex` count pattern matches and `base_sha256` is a digest of their places;
    `spans` adds those that only the model finds. Places are kind:start:end in code points, the end
    exclusive. Null and empty texts have none. Repeated rows come back repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        from hashlib import sha256

        for doc_id, text in documents_of(batch):
            base = [span[:3] for span in base_spans(text)]
            added = [(start, 3, end) for start, end in shared.value.spans(text)
                     if not any(start < b_end and b_start < end for b_start, _, b_end in base)]
            places = _in_characters(text, base + added)
            named = ",".join(place for place, (_, kind, _) in zip(places, base))
            in_order = sorted(zip(base + added, places))
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            yield (doc_id, *counts, sha256(named.encode()).hexdigest(), ",".join(place for _, place in in_order))

    return map_batches(documents, rows, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                        "spans string")


def _in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[str]:
    """kind:start:end of the spans, their byte offsets turned into code points."""
    offsets, at, characters = {}, 0, 0
    for offset in sorted({offset for start, _, end in spans for offset in (start, end)}):
        characters += len(text[at:offset].translate(None, _CONTINUES))
        offsets[offset], at = characters, offset
    return [f"{KINDS[kind]}:{offsets[start]}:{offsets[end]}" for start, kind, end in spans]
