"""Token ids in compressed files that readers can open at any document.

A file is a standard Zstandard stream in the public seekable layout: one independent frame per
document, holding its ids as little-endian unsigned 32-bit integers, and at the end a seek table
with the sizes and a checksum of every frame. A leading skippable frame lists the doc_ids. Any
Zstandard program can unpack a file whole; `read_documents` unpacks only the frames asked for.
"""

from __future__ import annotations

import io
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhflow.llm.caches import make_room
from kwhflow.llm.frames import batches_of, documents_of

# Magic numbers of the Zstandard format and its seekable extension.
INDEX_FRAME = 0x184D2A50
SEEK_TABLE_FRAME = 0x184D2A5E
SEEK_TABLE_END = b"\xb1\xea\x92\x8f"
HAS_CHECKSUMS = 0x80

HEADER = struct.Struct("<II")  # magic number and size of a skippable frame
FOOTER = struct.Struct("<IB")  # frames and flags, before the closing magic number
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

FILE_BYTES = 64 << 20
CACHED_WORDS = 600_000
CACHED_BYTES = 64  # longer words hardly ever recur
WORD_END = "</w>"
TEXTS = 500  # that are encoded together
NO_ID = -(2**63)  # stands for a null doc_id


class CorruptFrame(ValueError):
    """A frame whose content does not match its checksum."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


@dataclass
class SeekableFile:
    """Frames collected for one file."""

    ids: list[int] = field(default_factory=list)
    frames: list[bytes] = field(default_factory=list)
    entries: list[tuple[int, int, int]] = field(default_factory=list)
    size: int = 0

    def add(self, doc_id: int | None, data: bytes, compressor: zstandard.ZstdCompressor) -> None:
        frame = compressor.compress(data)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.frames.append(frame)
        self.entries.append((len(frame), len(data), _checksum(data)))
        self.size += len(frame)

    def content(self) -> bytes:
        ids = np.array(self.ids, "<i8").tobytes()
        index = HEADER.pack(INDEX_FRAME, len(ids)) + ids
        entries = np.array([(len(index), 0, _checksum(b"")), *self.entries], ENTRY)
        table = entries.tobytes() + FOOTER.pack(len(entries), HAS_CHECKSUMS) + SEEK_TABLE_END
        return b"".join([index, *self.frames, HEADER.pack(SEEK_TABLE_FRAME, len(table)), table])


def seek_table(file: io.BufferedIOBase) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_ids, offsets, entries) of the document frames; reads only the two ends of the file."""
    tail = FOOTER.size + len(SEEK_TABLE_END)
    file.seek(-tail, io.SEEK_END)
    footer = file.read(tail)
    if not footer.endswith(SEEK_TABLE_END):
        raise ValueError("no seek table at the end of the file")
    frames, _ = FOOTER.unpack(footer[:FOOTER.size])
    file.seek(-tail - frames * ENTRY.itemsize, io.SEEK_END)
    entries = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
    file.seek(HEADER.size)
    ids = np.frombuffer(file.read(int(entries["packed"][0]) - HEADER.size), "<i8")
    return ids, np.cumsum(entries["packed"], dtype=np.int64)[:-1], entries[1:]


def read_documents(file: io.BufferedIOBase, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids as bytes) of the wanted documents, all by default; other frames are not touched."""
    ids, offsets, entries = seek_table(file)
    chosen = range(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted))).tolist()
    unpack = zstandard.ZstdDecompressor()
    for k in chosen:
        file.seek(offsets[k])
        data = unpack.decompress(file.read(entries["packed"][k]), max_output_size=max(1, int(entries["size"][k])))
        if _checksum(data) != entries["checksum"][k]:
            raise CorruptFrame(f"document {ids[k]}")
        yield (None if ids[k] == NO_ID else int(ids[k])), data


class WordEncoder:
    """Token ids of a text, looked up word by word.

    For tokenizers that drop white space and never join text across it, a word's ids do not depend
    on its neighbours, so each word is encoded once as long as it stays in the cache.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that only end a run of letters or signs
        for token, i in self.tokenizer.get_vocab().items():
            self.closes[i] = token.endswith(WORD_END)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [self._lower(text).split() for text in texts]
        known = self.known
        new = set().union(*words).difference(known)
        if make_room(known, CACHED_WORDS, len(new)):
            new = set().union(*words).difference(known)
        parts = {word: self._parts(word) for word in new}
        self._learn(set(chain.from_iterable(parts.values())).difference(known))
        known.update((word, b"".join(map(known.__getitem__, some))) for word, some in parts.items() if len(some) > 1)
        encoded = [b"".join(map(known.__getitem__, some)) for some in words]
        for word in [word for word in new if len(word) > CACHED_BYTES]:
            for part in {word, *parts[word]}:
                known.pop(part, None)
        return encoded

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words. Those of letters only are encoded as one text, as each has one closing id."""
        letters = [word for word in words if word.decode().isalpha()]
        joined = self.tokenizer.encode_batch_fast([b" ".join(letters).decode()], add_special_tokens=False)
        ids = np.array(joined[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self.closes[ids]) + 1)
        if len(ends) == len(letters):
            packed, start = ids.tobytes(), 0
            for word, end in zip(letters, ends.tolist()):
                self.known[word], start = packed[start:end], end
            words = words.difference(letters)
        encodings = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, struct.pack(f"<{len(ids)}I", *ids)) for w, ids in zip(words, (e.ids for e in encodings)))

    @staticmethod
    def _lower(text: bytes) -> bytes:
        """The tokenizer ignores case, except in special tokens and where a combining mark follows."""
        return text if b"<|" in text or b"\xcc" in text or b"\xcd" in text else text.lower()

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, ...]:
        """A word and the full stops or commas after it, which are tokens of their own."""
        core = word.rstrip(b".,")
        return (core, word[len(core):]) if core[-1:].isalnum() and len(core) < len(word) else (word,)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so that its cache outlives a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_json)


def write_tokens(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text, append `end_id` to each and write the files in ascending doc_id order.

    `tokenizer_json` is the content of a tokenizer file. A null or empty text holds only `end_id`.
    Repeated rows are written repeatedly; null doc_ids come first. Each file covers a range of
    doc_ids. The folder must not exist yet; any file system that Spark writes to will do, as the
    files go through its text writer: one value and file per row, whose line end closes the seek table.
    """
    end = np.array([end_id], "<u4").tobytes()
    vocabulary = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema([("value", pa.binary())])

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        encoder, compressor = word_encoder(vocabulary.value), zstandard.ZstdCompressor(level=1)
        file = SeekableFile()
        for batch in batches:
            rows = documents_of(batch)
            while some := list(islice(rows, TEXTS)):
                for (doc_id, _), ids in zip(some, encoder.encode([text for _, text in some])):
                    file.add(doc_id, ids + end, compressor)
                    if file.size >= FILE_BYTES:
                        yield (file.content()[:-len(SEEK_TABLE_END)],)
                        file = SeekableFile()
        if file.ids:
            yield (file.content()[:-len(SEEK_TABLE_END)],)

    ordered = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    content = ordered.mapInArrow(lambda b: batches_of(files(b), schema, 1), "value binary")
    (content.select(F.col("value").cast("string").alias("value")).write
     .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEK_TABLE_END.decode("ISO-8859-1")).text(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the folder's files.

    `start` counts the ids of all documents before it, across files.
    """
    files = (spark.read.format("binaryFile").load(folder).where("length > 0")
             .select("path", F.col("content")))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                ids, _, entries = seek_table(pa.BufferReader(content.as_buffer()))
                yield path.as_py(), int(ids[0]), int(ids[-1]), int(entries["size"].sum(dtype=np.int64)) // 4

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                before, name = 0, path.as_py()
                for doc_id, data in read_documents(pa.BufferReader(content.as_buffer())):
                    yield name, doc_id, before, len(data) // 4, zlib.crc32(data)
                    before += len(data) // 4

    sizes = pa.schema([("path", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("n", pa.int64())])
    found = pa.schema([("path", pa.string()), ("doc_id", pa.int64()), ("before", pa.int64()),
                       ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    order = Window.orderBy("first", "last", "path").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = (files.mapInArrow(lambda b: batches_of(totals(b), sizes), "path string, first long, last long, n long")
              .select("path", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("file_start")))
    return (files.mapInArrow(lambda b: batches_of(rows(b), found),
                             "path string, doc_id long, before long, n_tokens long, ids_crc32 long")
            .join(starts, "path")
            .select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
