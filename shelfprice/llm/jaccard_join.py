"""Exact Jaccard join of documents on word shingles, by means of relations between sets.

Every set is indexed under its first few shingles in a common order, rare ones first: two
sets over the threshold share one of them. Three relations spare most comparisons:

* Unrelated texts often share a shingle, and the more texts there are, the more of them do; hardly
  any share a whole part of several shingles. Sets are cut into a few more parts than linked ones can
  differ in. Sets that share a part, directly or over others, form a family, and only sets of one
  family are compared. (Below a similarity of 75 % parts would be too small to tell sets apart.)
* Index lists fall into blocks by set size, and blocks whose sizes or token positions can't
  give enough common shingles are skipped.
* Sets that resemble each other closely form a star around a leader, and the leader's
  answers serve them all. If a star's set lost k of its leader's shingles at most, its
  overlap with any other set is at most k above the leader's, so only sets for which that
  leaves a doubt are compared themselves.

Candidate pairs first meet as bitmaps of about one bit a shingle, which bound their overlap from
above; the sets themselves, 64 times as large, are only sent for pairs that this leaves open. Pairs
that earlier links have joined already aren't compared at all.

Equal sets are handled as one. A group of thousands of near copies thus costs about one
comparison for each copy, not one for each pair.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.components import components
from shelfprice.llm.tables import broadcast_if_small, stored
from shelfprice.llm.texts import mix, shingle_sets, texts

COMMON_SHINGLES = 1 << 20
COUNTED_TOGETHER = 1 << 22
#: Sets are divided into families from this similarity (in %) on.
PARTS_FROM = 75
#: Smallest sizes of the classes in which sets are cut into equally many parts.
SIZE_CLASSES = [1, 2, 3]
while SIZE_CLASSES[-1] < 1 << 40:
    SIZE_CLASSES.append(SIZE_CLASSES[-1] * 3 // 2)
#: Up to so many ids are sent to the texts; texts are shuffled to the ids beyond that.
BROADCAST_IDS = 2_000_000


def _kept(table: DataFrame) -> DataFrame:
    """The table written to the shared folder: each is read several times."""
    return stored(table, "jaccard_join")


def held_often(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes found at least four times in the given arrays, and how many times; empties the list to save memory."""
    values = np.concatenate(held)
    held.clear()
    values.sort()
    # In order, a hash found n times equals the third one after it n - 3 times.
    often, counts = np.unique(values[:-3][values[:-3] == values[3:]], return_counts=True)
    return often, counts + 3


def common_shingles(docs: DataFrame, size: int, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the (at most `most`) shingles that most documents hold, and how many documents hold each.

    Counts are summed over batches that leave out what they hold fewer than four times. The
    result only sets which shingles and parts of a set are indexed, so it never changes an answer.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            values, counts = held_often(held)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])

        for part in texts(batches):
            for one in shingle_sets(part, size):
                held.append(one)
                n += len(one)
            if n > COUNTED_TOGETHER:
                yield counted()
                n = 0
        if held:
            yield counted()

    top = (docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(most).toPandas())
    hashes = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top["n"].to_numpy(np.int64)[order]


def most_apart(n: int, percent: int) -> int:
    """How many shingles a set of n can have apart from a set linked to it, both ways together."""
    return (100 - percent) * (n + 100 * n // percent) // (100 + percent)


@lru_cache(maxsize=1000)
def _part_starts(size_class: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of sets of a size class begin among all hashes, and a number for each part."""
    n_parts = 3 * (most_apart(SIZE_CLASSES[size_class + 1] - 1, percent) + 1) // 2 + 2
    starts = np.arange(n_parts, dtype=np.uint64) * np.uint64((1 << 64) // n_parts)
    return starts, mix(starts, size_class + 10)


def rarest_parts(one: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts that lead to a set's family, given its sorted shingles and how rare each is.

    Linked sets differ in `most_apart` parts at most, so of one more than that, taken in an order
    that depends on the parts alone, they share one. Both must be cut alike: a set is cut for its own
    size class and for those of larger sets that it can be linked to.
    """
    sums, rare = np.zeros(len(one) + 1, np.uint64), np.zeros(len(one) + 1, np.int64)
    np.cumsum(mix(one, 4), out=sums[1:])
    np.cumsum(rarity, out=rare[1:])
    found = []
    for size_class in range(bisect_right(SIZE_CLASSES, len(one)) - 1,
                            bisect_right(SIZE_CLASSES, 100 * len(one) // percent)):
        starts, numbers = _part_starts(size_class, percent)
        places = np.append(np.searchsorted(one, starts), len(one))
        parts = mix(np.diff(sums[places]) + numbers)
        found.append(parts[np.lexsort((parts, -np.diff(rare[places])))[: most_apart(len(one), percent) + 1]])
    return np.concatenate(found)


def parities(one: np.ndarray) -> np.ndarray:
    """A bitmap of n to 2n bits (64 at least) that tells where an odd number of the set's n shingles fall.

    Adding or removing a shingle changes one bit, so sets differ in at least as many shingles as
    their bitmaps do in bits.
    """
    bits = 64 << max(0, (len(one) - 1).bit_length() - 6)
    odd = np.bincount((mix(one, 3) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(found).view(np.int64))


def shingle_index(docs: DataFrame, size: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each document's set size, two hashes of the set, its bitmap, its rarest parts, and the shingles to index it under."""
    hashes, counts = common
    # In sixteenths of a bit; shingles that aren't listed count as held by two documents.
    bits = np.round(16 * np.log2(2 * counts.max(initial=2) / np.append(counts, 2))).astype(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            sizes, keys, keys2, bitmaps, parts, indexed = [], [], [], [], [], []
            for one in shingle_sets(part, size):
                n = len(one)
                sizes.append(n)
                keys.append(mix(one, 1).sum(dtype=np.uint64))
                keys2.append(mix(one, 2).sum(dtype=np.uint64))
                bitmaps.append(parities(one))
                rarity = np.full(n, bits[-1])
                if len(hashes) and n:
                    at = np.minimum(np.searchsorted(hashes, one), len(hashes) - 1)
                    rarity = np.where(hashes[at] == one, bits[at], bits[-1])
                parts.append(rarest_parts(one, rarity, percent) if n and percent >= PARTS_FROM else one[:0])
                one = one[np.argsort(-rarity, kind="stable")]
                indexed.append(one[: n - (percent * n + 99) // 100 + 1] if n else one)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(sizes, pa.int64()),
                 *(pa.array(np.array(k, np.uint64).view(np.int64)) for k in (keys, keys2)),
                 _lists(bitmaps), _lists(parts), _lists(indexed)],
                ["doc_id", "n", "key", "key2", "bitmap", "parts", "indexed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, key long, key2 long, bitmap array<long>, parts array<long>, indexed array<long>")


def families(sets: DataFrame) -> DataFrame:
    """Families (id, family) of the sets that share a part with another, from their ids and parts."""
    first = F.min("id").over(Window.partitionBy("part"))
    found = components(sets.select("id", F.explode("parts").alias("part")).withColumn("first", first)
                       .where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    return found.select(F.col("node").alias("id"), F.col("component").alias("family")).union(
        found.select("component", "component").distinct())


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), _lists(list(shingle_sets(part, size)))], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>")


def _most_shared(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add n_a, n_b and `most`, which the overlap can't exceed, to pairs of set ids (a, b)."""
    one, other = (bitmaps.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"),
                                 F.col("bitmap").alias(f"bits_{x}")) for x in "ab")
    a_wider = F.size("bits_a") > F.size("bits_b")
    wide, slim = F.when(a_wider, F.col("bits_a")).otherwise(F.col("bits_b")), F.when(
        a_wider, F.col("bits_b")).otherwise(F.col("bits_a"))
    width = F.size("slim")

    def xor(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y)

    # A bitmap of twice the width folds onto the other one; wider ones tell nothing but their sizes.
    folded = F.when(F.size("wide") == width, F.col("wide")).when(F.size("wide") == 2 * width, F.zip_with(
        F.slice("wide", 1, width), F.slice("wide", width + 1, width), xor))
    apart = F.aggregate(F.zip_with("folded", "slim", xor), F.lit(0), lambda sum_, x: sum_ + F.bit_count(x))
    return (pairs.join(one, "a").join(other, "b")
            .withColumns({"wide": wide, "slim": slim}).withColumn("folded", folded)
            .withColumn("most", F.floor((F.col("n_a") + F.col("n_b") - F.greatest(
                apart, F.abs(F.col("n_a") - F.col("n_b")))) / 2))
            .drop("bits_a", "bits_b", "wide", "slim", "folded"))


def _overlaps(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Add n_a, n_b and overlap to pairs of set ids (a, b), from the texts of just these documents."""
    pairs = _kept(pairs.select("a", "b", *(c for c in pairs.columns if c not in ("a", "b"))))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _kept(_sets(docs.join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left_semi"), size))
    one, other = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    other = other.join(broadcast_if_small(pairs.select("b").distinct()), "b", "left_semi")
    return (one.join(broadcast_if_small(pairs), "a").join(other, "b")
            .withColumns({"n_a": F.size("set_a").cast("long"), "n_b": F.size("set_b").cast("long"),
                          "overlap": F.size(F.array_intersect("set_a", "set_b")).cast("long")})
            .drop("set_a", "set_b"))


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least `percent` / 100.

    A document's set holds its distinct shingles of `size` words, A-Z in lower case, words
    being runs without ASCII white space; with fewer words the whole sequence is the only
    shingle. A document without words, or with a null text, has an empty set and no links.
    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over links.
    """
    docs = docs.select("doc_id", "text")
    index = _kept(shingle_index(docs, size, percent, common_shingles(docs, size)))
    distinct = (index.where("n > 0").groupBy("key", "key2")
                .agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("parts").alias("parts"),
                     F.first("indexed").alias("indexed")))
    related, token = distinct, F.col("token")
    if percent >= PARTS_FROM:
        related = distinct.join(broadcast_if_small(_kept(families(distinct)), BROADCAST_IDS), "id")
        token = F.xxhash64("token", "family")
    lists = (related.select("*", F.posexplode("indexed").alias("pos", "token"))
             .select(token.alias("token"), "id", "n", (F.col("n") - F.col("pos")).alias("rest")).repartition("token"))
    # In order of size, a set without a partner of fitting size next to it has none in the list. Nor has
    # one with too few shingles from this one on to be linked even to the smallest set there.
    by_size = Window.partitionBy("token").orderBy("n", "id")
    lists = _kept(lists.withColumns({"below": F.lag("n").over(by_size), "above": F.lead("n").over(by_size),
                                     "smallest": F.first("n").over(by_size)})
                        .where(f"100 * below >= {percent} * n OR 100 * n >= {percent} * above")
                        .where(f"{100 + percent} * rest >= {percent} * (n + smallest)")
                        .drop("below", "above", "smallest"))
    needed = lists.select(F.col("id").alias("doc_id")).distinct()
    bitmaps = _kept(index.select("doc_id", "n", "bitmap").join(broadcast_if_small(needed, BROADCAST_IDS), "doc_id",
                                                               "left_semi").withColumnRenamed("doc_id", "id"))
    enough = f"{100 + percent} * overlap >= {percent} * (n_a + n_b)"
    possible = f"{100 + percent} * most >= {percent} * (n_a + n_b)"

    # Stars: sets that share their first listed shingle look to the smallest id among them.
    first = lists.groupBy("id").agg(F.max_by("token", F.struct("rest", "token")).alias("token"),
                                    F.first("n").alias("n"))
    leaders = first.groupBy("token").agg(F.min("id").alias("b"))
    tried = _overlaps(_most_shared(first.join(leaders, "token").where("id != b").select(F.col("id").alias("a"), "b"),
                                   bitmaps).where(possible).select("a", "b"), docs, size)
    followers = _kept(tried.where(enough).select(F.col("a").alias("id"), F.col("b").alias("leader"),
                                                       (F.col("n_a") - F.col("overlap")).alias("lost")))
    members = _kept(first.select("id", "n").join(followers, "id", "left").select(
        "id", "n", F.coalesce("leader", "id").alias("leader"), F.coalesce("lost", F.lit(0)).alias("lost")))

    # Edited versions of one text are mostly linked to that text, if not to each other.
    links = _kept(_overlaps(_most_shared(_central_sets(lists, members), bitmaps).where(possible).select("a", "b"),
                            docs, size).where(enough).select("a", "b")
                  .union(followers.select(F.col("id").alias("a"), F.col("leader").alias("b"))))
    found = components(links)

    pairs = star_pairs(lists, members, found, percent)
    stars = members.groupBy("leader").agg(F.min("n").alias("low"), F.max("lost").alias("far"))
    one, other = (stars.select(F.col("leader").alias(x), F.col("low").alias(f"low_{x}"), F.col("far").alias(f"far_{x}"))
                  for x in "ab")
    pairs = (_most_shared(pairs, bitmaps).join(one, "a").join(other, "b")
             .where(f"{100 + percent} * (most + far_a + far_b) >= {percent} * (low_a + low_b)"))
    compared = _kept(_overlaps(pairs.select("a", "b"), docs, size))
    more = compared.where(enough).select("a", "b")
    if not more.isEmpty():
        links = links.union(more)
        found = components(links)

    further = _member_links(compared.where(f"NOT ({enough})"), members, found, bitmaps, docs, size, percent)
    if not further.isEmpty():
        found = components(links.union(further))
    classes = (distinct.select("key", "key2", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
               .select("key", "key2", F.coalesce("component", "id").alias("component_id")))
    return index.join(classes, ["key", "key2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _central_sets(lists: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each leader and the central set of the longest index list that holds the leader.

    Central is the set with the fewest rarer shingles: a text rather than its edited versions.
    """
    central = lists.groupBy("token").agg(
        F.count("*").alias("sets"), F.max_by("id", F.struct(F.col("rest") / F.col("n"), -F.col("id"))).alias("b"))
    leaders = members.where("id = leader").select("id")
    return (lists.join(leaders, "id").join(central, "token").groupBy(F.col("id").alias("a"))
            .agg(F.max_by("b", F.struct("sets", "token")).alias("b")).where("a != b"))


def star_pairs(lists: DataFrame, members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of leaders in different components whose stars hold sets that may be linked by their index lists.

    Lists are joined in blocks, one row for each star and size class under each token. Lists within
    one component are left out, so a large group of near copies isn't paired with itself.
    """
    step = float(np.log(100 / percent)) if percent < 100 else 1e-9
    placed = (members.join(found.withColumnRenamed("node", "leader"), "leader", "left")
              .select("id", "leader", F.coalesce("component", "leader").alias("within")))
    token = Window.partitionBy("token")
    blocks = _kept(lists.join(placed, "id")
                   .withColumns({"first": F.min("within").over(token), "last": F.max("within").over(token)})
                   .where("first != last").withColumn("block", F.floor(F.log("n") / step))
                   .groupBy("token", "leader", "within", "block")
                   .agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("rest").alias("rest")))
    columns = ("leader", "within", "low", "high", "rest")
    a = blocks.select("token", "block", *(F.col(c).alias(f"{c}_a") for c in columns))
    b = blocks.select("token", F.explode(F.array([F.col("block") + i for i in (-1, 0, 1)])).alias("block"),
                      *(F.col(c).alias(f"{c}_b") for c in columns))
    return (a.join(b, ["token", "block"])
            .where("leader_a < leader_b AND within_a != within_b")
            .where(f"100 * high_a >= {percent} * low_b AND 100 * high_b >= {percent} * low_a")
            .where(f"{100 + percent} * least(rest_a, rest_b) >= {percent} * (low_a + low_b)")
            .select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b")).distinct())


def _across(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sets lie in different components so far."""
    one, other = (found.select(F.col("node").alias(x), F.col("component").alias(f"in_{x}")) for x in "ab")
    return (pairs.join(one, "a", "left").join(other, "b", "left")
            .where("coalesce(in_a, a) != coalesce(in_b, b)").drop("in_a", "in_b"))


def _member_links(apart: DataFrame, members: DataFrame, found: DataFrame, bitmaps: DataFrame, docs: DataFrame,
                  size: int, percent: int) -> DataFrame:
    """Links between sets of two stars whose leaders aren't linked, as far as the leaders' overlap allows any.

    First the sets of one star are compared with the other star's leader, then, where that
    still leaves a doubt, with the other star's sets.
    """
    enough = f"{100 + percent} * overlap >= {percent} * (n_a + n_b)"
    stars = members.groupBy("leader").agg(F.min("n").alias("low"), F.max("lost").alias("far"))

    def named(table: DataFrame, **names: str) -> DataFrame:
        return table.select(*(F.col(c).alias(name) for c, name in names.items()))

    open_ = (_across(apart.select("a", "b", "overlap"), found)
             .join(named(stars, leader="a", low="low_a", far="far_a"), "a")
             .join(named(stars, leader="b", low="low_b", far="far_b"), "b")
             .where("far_a + far_b > 0")
             .where(f"{100 + percent} * (overlap + far_a + far_b) >= {percent} * (low_a + low_b)"))
    doubt = (open_.join(named(members, leader="a", id="id", n="n", lost="lost"), "a")
             .where(f"{100 + percent} * (overlap + lost + far_b) >= {percent} * (n + low_b)")
             .select(F.col("id").alias("a"), "b", "low_b", "far_b"))
    doubt = (_most_shared(doubt, bitmaps).where(f"{100 + percent} * (most + far_b) >= {percent} * (n_a + low_b)")
             .select("a", "b", "low_b", "far_b"))
    near = _kept(_overlaps(doubt, docs, size))
    rest = (near.where(f"NOT ({enough}) AND far_b > 0").select("a", "b", "n_a", "overlap")
            .join(named(members, leader="b", id="id", n="n", lost="lost"), "b").where("id != b")
            .where(f"{100 + percent} * (overlap + lost) >= {percent} * (n_a + n)")
            .select("a", F.col("id").alias("b")))
    rest = (_most_shared(rest, bitmaps).where(f"{100 + percent} * most >= {percent} * (n_a + n_b)").select("a", "b"))
    return _kept(near.where(enough).select("a", "b").union(_overlaps(rest, docs, size).where(enough).select("a", "b")))
