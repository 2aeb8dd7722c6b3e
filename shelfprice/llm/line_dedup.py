"""Removal of lines that earlier documents hold already.

Line hashes are range-partitioned with document and position as secondary sort keys,
so a line that stands in a third of all documents spreads over as many partitions as
it needs. Each partition streams its sorted rows and remembers one line at a time; what
it must know of the rows before it is one row per partition. The result is a compressed
keep bitmap for each document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice.llm.texts import WHITE, Texts, texts
from shelfprice.sources.storage import materialize

MIN_LENGTH = 10


def _line_edges(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and each text's first line; an empty text is one empty line."""
    breaks = np.flatnonzero(part.data == 10)
    before = np.searchsorted(breaks, part.offsets)
    texts_, lines = np.arange(len(part)), np.diff(before) + 1
    first = np.concatenate([[0], np.cumsum(lines)])
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    inner = np.arange(len(breaks)) + np.repeat(texts_, lines - 1)
    starts[first[:-1]], ends[first[1:] - 1] = part.offsets[:-1], part.offsets[1:]
    ends[inner], starts[inner + 1] = breaks, breaks + 1
    return starts, ends, first


def _trimmed(part: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same spans without ASCII white space at both ends; blank lines become empty."""
    solid = np.flatnonzero(~WHITE[part.data])
    if not len(solid):
        return starts, starts
    left = np.searchsorted(solid, starts)
    right = np.searchsorted(solid, ends)
    filled = right > left
    return (np.where(filled, solid[np.minimum(left, len(solid) - 1)], starts),
            np.where(filled, solid[np.maximum(right - 1, 0)] + 1, starts))


def line_keys(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row for each line whose key has at least `min_length` code points.

    The key is the line without ASCII white space at its ends and with A-Z in lower case. It is
    returned as two independent 64-bit hashes (key, key2), with doc_id and the line's position.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            starts, ends, first = _line_edges(part)
            left, right = _trimmed(part, starts, ends)
            points = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
            rows = np.flatnonzero(points[right] - points[left] >= min_length)
            doc = np.repeat(np.arange(len(part)), np.diff(first))[rows]
            left, right = left[rows], right[rows]
            key2 = [zlib.crc32(part.data[a:b].tobytes().lower()) for a, b in zip(left, right)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.hashes(left, right, lower=True).view(np.int64)), pa.array(key2, pa.int64()),
                 part.rows.column("doc_id").take(pa.array(doc)), pa.array((rows - first[doc]).astype(np.int32))],
                ["key", "key2", "doc_id", "line"])

    return docs.select("doc_id", "text").mapInArrow(run, "key long, key2 long, doc_id long, line int")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Rows of `line_keys` whose key an earlier document (smaller doc_id) holds.

    Rows are sorted by key, document and position over all partitions. The sorted rows are
    checkpointed, since two passes must see the same borders: the first reads which key and
    document each partition ends with, the second streams the rows with that knowledge.
    """
    keys = ["key", "key2"]
    ordered = materialize(lines.repartitionByRange(*keys, "doc_id", "line")
                          .sortWithinPartitions(*keys, "doc_id", "line"))

    def last_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The partition's last key and the first document that holds it there."""
        last = None
        for batch in batches:
            if batch.num_rows:
                key, key2, doc = (batch.column(c).to_numpy() for c in (*keys, "doc_id"))
                at = int(np.argmax((key == key[-1]) & (key2 == key2[-1])))
                if last is None or last[1:3] != (int(key[-1]), int(key2[-1])):
                    last = (TaskContext.get().partitionId(), int(key[-1]), int(key2[-1]), int(doc[at]))
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in last], ["part", *keys, "doc_id"])

    carried: dict[int, tuple[int, int, int]] = {}
    held = None
    ends = {row.part: tuple(row)[1:] for row in
            ordered.mapInArrow(last_key, "part long, key long, key2 long, doc_id long").collect()}
    for part in range(max(ends, default=-1) + 1):
        if held:
            carried[part] = held
        if part in ends and (held is None or held[:2] != ends[part][:2]):
            held = ends[part]

    def later(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, key2, first = carried.get(TaskContext.get().partitionId(), (None, None, None))
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, doc = (batch.column(c).to_numpy() for c in (*keys, "doc_id"))
            new = np.ones(len(a), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            firsts = doc[new]
            if key is not None and (a[0], b[0]) == (key, key2):
                firsts[0] = first
            owner = firsts[np.cumsum(new) - 1]
            key, key2, first = int(a[-1]), int(b[-1]), int(owner[-1])
            yield batch.select(["doc_id", "line"]).filter(pa.array(doc != owner))

    return ordered.mapInArrow(later, "doc_id long, line int")


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Which lines of each document stay when repeated lines go.

    A line goes if its key (see `line_keys`) also stands in a document with a smaller doc_id.
    Repeats inside one document stay, as do lines with shorter keys. Returns a row for each
    document that loses lines: doc_id and dropped, a zlib-compressed bitmap with a set bit, the
    lowest bit first, for each dropped line; the bits after the last dropped line are left out.
    Null and empty texts are one empty line, which stays.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines in batch.column("lines"):
                places = lines.values.to_numpy()
                bits = np.zeros(places.max() + 1, np.uint8)
                bits[places] = 1
                maps.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(maps, pa.binary())],
                                             ["doc_id", "dropped"])

    return (repeated_lines(line_keys(docs, min_length)).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
            .mapInArrow(pack, "doc_id long, dropped binary"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the bitmaps: doc_id, text without the dropped lines, n_lines (before) and n_dropped."""
    counts = {"n_lines": pa.int64(), "n_dropped": pa.int64()}
    return _apply(docs.select("doc_id", "text"), bitmaps, counts)


def keep_first_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The documents, with all their columns, without the lines that earlier documents hold."""
    return _apply(docs, keep_bitmaps(docs, min_length), {})


def _apply(docs: DataFrame, bitmaps: DataFrame, counts: dict[str, pa.DataType]) -> DataFrame:
    names, packed = docs.columns, "dropped"
    while packed in names:
        packed = f"_{packed}"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            kept, n_lines, n_dropped = [], [], []
            for i, bitmap in enumerate(part.rows.column(packed).to_pylist()):
                text, gone = part.text(i), 0
                n_lines.append(text.count(b"\n") + 1)
                if bitmap:
                    lines = text.split(b"\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")
                    drop = np.zeros(len(lines), bool)
                    drop[: len(bits)] = bits[: len(lines)]
                    gone = int(drop.sum())
                    text = b"\n".join([line for line, out in zip(lines, drop) if not out])
                kept.append(text.decode())
                n_dropped.append(gone)
            columns = [pa.array(kept, pa.string()) if name == "text" else part.rows.column(name) for name in names]
            extra = [pa.array({"n_lines": n_lines, "n_dropped": n_dropped}[name], kind) for name, kind in counts.items()]
            yield pa.RecordBatch.from_arrays([*columns, *extra], [*names, *counts])

    schema = reduce(lambda known, name: known.add(name, "long"), counts, StructType(docs.schema.fields))
    return (docs.join(bitmaps.withColumnRenamed("dropped", packed), "doc_id", "left").select(*names, packed)
            .mapInArrow(run, schema))
