"""Removal of long byte strings that occur more than once in a corpus.

Sampled suffixes stand for each batch of documents: those where the hash of the first bytes is
the smallest within a window of `length` bytes, so that equal strings of that length are
sampled at the same place. A batch is kept as a table of these hashes, its suffix heads. The
tables form a logarithmic family: a new batch is joined with every level, and two levels of equal
size are merged into one of twice the size, so a head is rewritten a logarithmic number of
times. Matching suffixes are then settled exactly, on hashes of whole strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.tables import broadcast_if_small, stored
from shelfprice.llm.texts import Texts, mix, texts
from shelfprice.sources.storage import new_run_dir

HEAD = 64
_PLACE_BITS = 30
SUFFIX = "doc_id long, head long, start int, count int, ahead int, context long"
#: Strings that are first compared together, by what all of them cover.
BLOCK = 8


def _suffixes(part: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Sampled suffixes: text number, hash of the head, first string start served, count of starts, head's distance from the first one, context hash.

    Every string of `length` bytes is served by exactly one suffix, and equal strings by
    suffixes with equal heads at the same distance. The context is all that the strings cover.
    """
    head = min(HEAD, length)
    n = len(part.data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 6
    at = np.arange(len(part.data) - head + 1)
    heads = part.hashes(at, at + head)
    least = (heads >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | at.astype(np.uint64)
    reach, width = 1, length - head + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    owner = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(part)), np.diff(part.offsets))[:n]
    inside = np.arange(n) + length <= part.offsets[text + 1]
    new = np.ones(n, bool)
    new[1:] = (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])
    new &= inside
    starts = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]]))
    context = part.hashes(starts, last + length) ^ mix(owner[starts] - starts, 3)
    return text[starts], heads[owner[starts]].view(np.int64), starts - part.offsets[text[starts]], last - starts + 1, \
        owner[starts] - starts, context.view(np.int64)


def suffix_table(docs: DataFrame, length: int) -> DataFrame:
    """The sampled suffixes of all documents; see `_suffixes`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            text, head, start, count, ahead, context = _suffixes(part, length)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id").take(pa.array(text)), pa.array(head), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(ahead.astype(np.int32)), pa.array(context)],
                ["doc_id", "head", "start", "count", "ahead", "context"])

    return docs.select("doc_id", "text").mapInArrow(
        run, SUFFIX)


class SuffixFamily:
    """Tables of suffix heads in levels, each with its size in batches, the largest first.

    Levels of equal size merge when the next batch arrives, so the last batch costs no merge.
    """

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def _merge(self) -> None:
        size, merged = self.levels.pop()
        alone = size
        while self.levels and self.levels[-1][0] == size:
            merged, size = merged.union(self.levels.pop()[1]).distinct(), 2 * size
        self.levels.append((size, merged if size == alone else stored(merged, "suffix_heads")))

    def add(self, heads: DataFrame) -> DataFrame:
        """Take in a batch (column head) and return the heads that occur twice in it or in an earlier one."""
        if self.levels:
            self._merge()
        counted = stored(heads.groupBy("head").agg(F.count("*").alias("n")), "suffix_heads")
        new = counted.select("head")
        found = [counted.where("n > 1").select("head")]
        found += [new.join(level, "head", "left_semi") for _, level in self.levels]
        self.levels.append((1, new))
        return reduce(DataFrame.union, found)


def _served(part: Texts) -> tuple[np.ndarray, ...]:
    """The text number of each struct in the texts' lists of spans, and the structs' fields."""
    lists = part.rows.column("spans")
    text = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
    return text, *(field.to_numpy().astype(np.int64) for field in lists.flatten().flatten())


def _counted(count: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on, up to each count."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _with_spans(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    # A left join deals the documents out just as the final cut does, so Spark shuffles them once for all.
    return docs.join(wanted.groupBy("doc_id").agg(F.collect_list(F.struct(
        *(c for c in wanted.columns if c != "doc_id"))).alias("spans")), "doc_id", "left")


def _blocks(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The strings served by the wanted suffixes (doc_id, start, count, ahead), in blocks by their distance from the head.

    `core` is a hash of the bytes that all strings of a block share, `whole` one of all that they
    cover. Equal strings lie in blocks with equal cores; blocks that are equal as a whole have equal strings.
    """
    size = max(1, min(BLOCK, length // 4))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            text, start, count, ahead = _served(part)
            least = (ahead - count + 1) // size
            number = ahead // size - least + 1
            near = (np.repeat(least, number) + _counted(number)) * size
            text, start, count, ahead = (np.repeat(x, number) for x in (text, start, count, ahead))
            begin, end = part.offsets[text], part.offsets[text + 1]
            head, far = begin + start + ahead, near + size - 1
            first, last = np.maximum(begin + start, head - far), np.minimum(begin + start + count - 1, head - near)
            core = part.hashes(head - near, head - far + length) ^ mix(near, 4)
            left = np.maximum(head - far, begin)
            whole = part.hashes(left, np.minimum(head - near + length, end)) ^ mix(head - left, 5)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id").take(pa.array(text)), pa.array((first - begin).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array((head - first).astype(np.int32)),
                 pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                ["doc_id", "start", "count", "ahead", "core", "whole"])

    return _with_spans(docs, wanted).mapInArrow(
        run, "doc_id long, start int, count int, ahead int, core long, whole long")


def _strings(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Hash of every string in the wanted spans (doc_id, start, count)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            text, start, count = _served(part)
            text, start = np.repeat(text, count), np.repeat(start, count) + _counted(count)
            at = start + part.offsets[text]
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(part.hashes(at, at + length).view(np.int64))], ["doc_id", "start", "string"])

    return _with_spans(docs, wanted).mapInArrow(run, "doc_id long, start int, string long")


def repeated_spans(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Byte ranges (doc_id, start, end) that strings of `length` bytes occurring elsewhere too cover.

    Ranges may overlap. Documents are taken in as `batches` batches of about equal size.
    """
    docs = docs.select("doc_id", "text")
    folder = f"{new_run_dir(docs.sparkSession, 'suffixes')}/table"
    (suffix_table(docs, length).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)))
     .write.partitionBy("batch").parquet(folder))
    suffixes, family = docs.sparkSession.read.schema(f"{SUFFIX}, batch long").parquet(folder), SuffixFamily()
    heads = stored(reduce(DataFrame.union, [family.add(suffixes.where(F.col("batch") == i).select("head"))
                                            for i in range(batches)]).distinct(), "repeated_heads")
    alike = stored(suffixes.drop("batch").join(broadcast_if_small(heads), "head"), "repeated_suffixes")
    # Equal contexts repeat as a whole. The others may share some of their strings, also with equal ones.
    contexts = stored(
        alike.groupBy("head", "context")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "count", "ahead")).alias("one")), "contexts")
    several = contexts.groupBy("head").agg(F.count("*").alias("contexts")).where("contexts > 1").select("head")
    end = (F.col("start") + F.col("count") - 1 + length).alias("end")
    whole = (alike.join(contexts.where("copies > 1").select("head", "context"), ["head", "context"])
             .select("doc_id", "start", end))
    # Blocks that repeat as a whole are settled. Where others have the same core, the strings of one of each kind are compared.
    kind = Window.partitionBy("core", "whole", "ahead", "count").orderBy("doc_id", "start")
    blocks = (_blocks(docs, contexts.join(several, "head").select("one.*"), length)
              .withColumn("cores", F.count("*").over(Window.partitionBy("core"))).where("cores > 1")
              .withColumn("copies", F.count("*").over(Window.partitionBy("core", "whole")))
              .withColumn("nth", F.row_number().over(kind)))
    single = (_strings(docs, blocks.where("cores > copies AND nth = 1").select("doc_id", "start", "count"), length)
              .withColumn("copies", F.count("*").over(Window.partitionBy("string"))).where("copies > 1")
              .select("doc_id", "start", (F.col("start") + length).alias("end")))
    return whole.union(blocks.where("copies > 1").select("doc_id", "start", end)).union(single)


def drop_repeats(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Cut every byte covered by a string of `length` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes; strings never cross documents and are judged on the input.
    Returns doc_id, kept (the remaining bytes), n_bytes (before), n_removed and n_spans, the
    number of separate cuts. Null, empty and short texts stay whole.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, length, batches)
    # Neighbouring strings of a document are one span before they meet its text.
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    joined = (spans.withColumn("reach", F.max("end").over(before))
              .withColumn("new", F.when(F.col("reach") >= F.col("start"), 0).otherwise(1))
              .withColumn("span", F.sum("new").over(Window.partitionBy("doc_id").orderBy("start", "end")
                                                    .rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            rows = []
            for i, cuts in enumerate(part.rows.column("cuts").to_pylist()):
                text, at, kept = part.text(i), 0, []
                for cut in cuts or ():
                    kept.append(text[at : cut["start"]])
                    at = cut["end"]
                kept = b"".join([*kept, text[at:]])
                rows.append((kept, len(text), len(text) - len(kept), len(cuts or ())))
            kept, *counts = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(joined, "doc_id", "left").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
