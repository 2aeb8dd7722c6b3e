"""Fill-in-the-middle training texts: the middle of a document moves behind its rest.

Documents are cut into pieces, each with its place in the new order. One shuffle by
document and a sort by place inside each partition put the pieces in order, so tasks
stream them: digests never join a long document in memory, and no step holds a partition.
A second sort of the same partitions, without another shuffle, gives the old order back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.texts import Texts, texts

#: What stands before the prefix, the middle and the suffix in a rearranged text.
MARKS = (b"<P>", b"<M>", b"<S>")
#: The places that prefix, middle and suffix take in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (1, 2, 0)}
#: Of 100 documents, so many are rearranged; of 100 rearranged ones, so many put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Pieces end with the first unit that reaches so many bytes.
PIECE_BYTES = 1 << 16
#: The k-th part of a document has places from k times this.
PART = 1 << 40

PIECE = pa.schema([("row", pa.int64()), ("place", pa.int64()), ("piece", pa.binary()), ("doc_id", pa.int64()),
                   ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                   ("middle_chars", pa.int64()), ("output_sha256", pa.string())])
TEXT = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.binary())])
DIGEST = pa.schema([*list(PIECE)[3:], ("restored_sha256", pa.string())])

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _spark_columns(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _batches(rows: Iterable[tuple], schema: pa.Schema, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about `limit` bytes, judged by the third column, the longest."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[2]) + 64
        if size >= limit:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def _cut(part: Texts, seed: int) -> Iterator[tuple]:
    """The pieces of some texts, rows of PIECE."""
    chars = (part.data & 0xC0) != 0x80
    n_chars = np.concatenate([[0], np.cumsum(chars)])
    inside = _LETTER[part.data]  # letters that follow a letter don't begin a unit
    inside[1:] &= inside[:-1].copy()
    inside[part.offsets[part.offsets < len(inside)]] = False
    units = np.flatnonzero(chars & ~inside)
    first = np.searchsorted(units, part.offsets).tolist()
    units = np.append(units, len(part.data))
    for i, (row, doc_id) in enumerate(zip(*(part.rows.column(c).to_pylist() for c in ("row", "doc_id")))):
        start, text, n = int(part.offsets[i]), part.text(i), first[i + 1] - first[i]
        one, two, drawn, order = _draws(doc_id, seed)
        if not text or drawn % 100 >= REARRANGED or any(mark in text for mark in MARKS):
            form, parts, facts = "plain", [(0, b"", 0, len(text))], (doc_id, n, "plain", None, None, None)
        else:
            form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
            a, b = sorted(int(units[first[i] + k % (n + 1)]) for k in (one, two))
            facts = doc_id, n, form, int(n_chars[a] - n_chars[start]), int(n_chars[b] - n_chars[a]), None
            parts = zip(ORDERS[form], MARKS, (0, a - start, b - start), (a - start, b - start, len(text)))
        for k, mark, at, end in parts:
            place = k * PART
            yield row, place, mark, *facts
            while at < end:
                to = min(end, int(units[np.searchsorted(units, start + min(at + PIECE_BYTES, end))]) - start)
                place += 1
                yield row, place, text[at:to], *facts
                at = to


def rearranged_pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged documents as pieces in order; a document's pieces, joined, are its new text.

    Returns row (a number of the document's row), place (ascends in a document), piece (UTF-8
    bytes), doc_id, n (units of the text: runs of A-Z and a-z, or single other characters),
    form (plain, psm or spm), prefix_chars and middle_chars (null if plain), and an empty
    column output_sha256. Rows are sorted by row and place within partitions, and no document
    is in two of them.

    A text stays plain if it is null or empty, holds one of the marks, or isn't drawn. Draws
    depend on doc_id and `seed` alone, so another run gives the same texts; a null doc_id
    draws like any other. Repeated rows are documents of their own. Only doc_id and text
    are read.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((piece for part in texts(batches) for piece in _cut(part, seed)), PIECE)

    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(cut, _spark_columns(PIECE))
            .repartition("row").sortWithinPartitions("row", "place"))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """Split a sorted stream of pieces into those of each document, without holding them."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    ahead = next(rows, None)

    def document(number: int) -> Iterator[tuple]:
        nonlocal ahead
        while ahead and ahead[0] == number:
            yield ahead
            ahead = next(rows, None)

    while ahead:
        yield document(ahead[0])


def rearranged_texts(pieces: DataFrame) -> DataFrame:
    """Whole new texts for training, one row for each document: doc_id, form and text."""
    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (list(document) for document in _documents(batches))
        yield from _batches(((d[0][3], d[0][5], b"".join(piece[2] for piece in d)) for d in found), TEXT)

    return pieces.mapInArrow(join, _spark_columns(TEXT)).withColumn("text", F.col("text").cast("string"))


def _put_back(document: Iterator[tuple]) -> Iterator[tuple]:
    """Read a new text from its start; the marks tell where each piece belongs in the old one."""
    digest, place = hashlib.sha256(), 0
    for row, _, piece, *facts in document:
        digest.update(piece)
        if facts[2] != "plain" and piece in MARKS:
            place = MARKS.index(piece) * PART
        else:
            place += 1
            yield row, place, piece, *facts
    yield row, len(MARKS) * PART, b"", *facts[:-1], digest.hexdigest()


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The old texts, rebuilt from the pieces of the new ones and their forms.

    Returns the same columns in the old order. The last piece of each document is empty and
    carries the digest of the new text in output_sha256.
    """
    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((piece for document in _documents(batches) for piece in _put_back(document)), PIECE)

    return pieces.mapInArrow(restore, _spark_columns(PIECE)).sortWithinPartitions("row", "place")


def _digest(document: Iterator[tuple]) -> tuple:
    digest = hashlib.sha256()
    for piece in document:
        digest.update(piece[2])
    return *piece[3:], digest.hexdigest()


def round_trip_digests(pieces: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n, form, prefix_chars, middle_chars, and the SHA-256
    of its new text (output_sha256) and of the text rebuilt from that (restored_sha256)."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(map(_digest, _documents(batches)), DIGEST)

    return restored_pieces(pieces).mapInArrow(digest, _spark_columns(DIGEST))
