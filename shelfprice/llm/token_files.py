"""Token files: independent zstandard frames with a seek table and checksums.

A file holds the token ids of consecutive documents as little-endian unsigned
32-bit integers. Every frame holds whole documents, can be decompressed alone and
carries its own content checksum. The last data frame is the directory: the
document ids and token counts. After it stands the seek table of the public
Zstandard seekable format, a skippable frame with the compressed and plain size
of every frame, so that a reader fetches and decompresses only what it needs.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfprice.llm.texts import texts
from shelfprice.llm.word_codes import ENCODED_BYTES, WordCodes

FRAME_BYTES = 1 << 18
#: Memory for the codes of known words in each Python worker; the more, the fewer words are encoded again.
WORD_TABLE_BYTES = 160_000_000
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
MANIFEST = "shard int, path string, n_docs long, n_tokens long"


class FrameWriter:
    """Writes one token file to an open stream."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.sizes: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0
        self.doc_ids: list[int] = []
        self.counts: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        self.waiting.append(data)
        self.waiting_bytes += len(data)
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids))
        if self.waiting_bytes >= self.frame_bytes:
            self._flush()

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.sizes.append((len(packed), len(data)))
        self.stream.write(packed)

    def _flush(self) -> None:
        if self.waiting:
            self._frame(b"".join(self.waiting))
            self.waiting, self.waiting_bytes = [], 0

    def finish(self) -> None:
        self._flush()
        self._frame(np.array(self.doc_ids, "<i8").tobytes() + np.array(self.counts, "<u4").tobytes())
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads documents of one token file; `opened` counts the frames decompressed."""

    def __init__(self, file):
        self.file, self.opened = file, 0
        end = file.size()
        n, _, magic = struct.unpack("<IBI", self._bytes(end - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a token file: the seek table is missing")
        sizes = np.frombuffer(self._bytes(end - 9 - 8 * n, 8 * n), "<u4").reshape(n, 2).astype(np.int64)
        self.places = np.concatenate([[0], np.cumsum(sizes[:, 0])])
        self.plain = np.concatenate([[0], np.cumsum(sizes[:-1, 1])])
        directory = self._frame(n - 1)
        n_docs = len(directory) // 12
        self.doc_ids = np.frombuffer(directory, "<i8", n_docs)
        self.counts = np.frombuffer(directory, "<u4", n_docs, 8 * n_docs).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])

    def _bytes(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _frame(self, i: int) -> bytes:
        """One frame's content; zstandard raises an error if its checksum doesn't match."""
        self.opened += 1
        return zstandard.ZstdDecompressor().decompress(
            self._bytes(int(self.places[i]), int(self.places[i + 1] - self.places[i])))

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
        """(doc_id, first token's place in the file, ids as bytes) of the wanted documents, or of all."""
        frame, data = -1, b""
        for i, doc_id in enumerate(self.doc_ids.tolist()):
            if wanted is not None and doc_id not in wanted:
                continue
            size = 4 * int(self.counts[i])
            if size:
                at = 4 * int(self.starts[i])
                holds = int(np.searchsorted(self.plain, at, side="right")) - 1
                if holds != frame:
                    frame, data = holds, self._frame(holds)
                at -= int(self.plain[frame])
            yield doc_id, int(self.starts[i]), data[at : at + size] if size else b""


@lru_cache(maxsize=2)
def _codes(tokenizer_file: str) -> WordCodes:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return WordCodes(lambda words: (array("i", e.ids).tobytes()
                                    for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)),
                     limit=WORD_TABLE_BYTES, splits=True)


def arrow_address(folder: str) -> str:
    """The address under which Arrow knows a folder: Spark's s3a:// and s3n:// are s3:// there."""
    return re.sub(r"^s3[an]://", "s3://", folder)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode every whole text, end each document with `end_id`, and write token files.

    `tokenizer_file` is a byte-level BPE file of the tokenizers library. Strings of special
    tokens inside a text are encoded as ordinary text. Null and empty texts consist of the
    end token alone. Files come in ascending order of doc_id, one for each range of ids. A
    task writes under a name of its own and then moves the file into place, so a repeated or
    speculative task can't leave half a file. Returns the manifest: one row for each file.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(arrow_address(folder))
        files.create_dir(root)
        path, own = f"{root}/tokens-{shard:06d}.zst", f"{root}/.{uuid.uuid4().hex}"
        n_docs = n_tokens = 0
        codes = _codes(tokenizer_file)
        with files.open_output_stream(own) as stream:
            writer = FrameWriter(stream)
            for part in texts(batches, limit=ENCODED_BYTES):
                ids, offsets = codes.encode(part)
                for doc_id, a, b in zip(part.rows.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                    writer.add(doc_id, np.append(ids[a:b], end_id))
                n_docs, n_tokens = n_docs + len(part), n_tokens + len(ids) + len(part)
            writer.finish()
        files.move(own, path)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "n_docs": n_docs, "n_tokens": n_tokens}],
                                         pa.schema([("shard", pa.int32()), ("path", pa.string()),
                                                    ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    spark = docs.sparkSession
    written = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(run, MANIFEST))
    return spark.createDataFrame(sorted(written.collect()), MANIFEST)


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame,
                     doc_ids: list[int] | None = None) -> DataFrame:
    """Read all documents, or the listed ones, from the files of a manifest.

    Returns doc_id, start (tokens of all documents before it), n_tokens and tokens (the ids
    as little-endian unsigned 32-bit integers). Only the files' directories and the frames
    that hold a requested document are decompressed.
    """
    files, start = [], 0
    for row in sorted(manifest.collect()):
        files.append((row.path, start))
        start += row.n_tokens
    wanted = None if doc_ids is None else set(doc_ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(arrow_address(folder))
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    rows, held = [], 0
                    for doc_id, at, data in FrameReader(file).documents(wanted):
                        rows.append((doc_id, row["start"] + at, len(data) // 4, data))
                        held += len(data)
                        if held > 1 << 22:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    paths = spark.sparkContext.parallelize(files, max(1, len(files)))
    return (spark.createDataFrame(paths, "path string, start long")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "tokens": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))
