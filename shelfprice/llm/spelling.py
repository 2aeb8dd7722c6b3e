"""Groups spelling variants: rare words that are one letter away from a much more frequent one.

Words are compared in a reduced alphabet of a few symbols. A word's reduced forms after
each possible edit are looked up among the reduced words, which finds all pairs one letter
apart and few others; the original strings then decide. Nothing is compared all with all,
and the number of lookups depends on a word's length alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.tables import stored
from shelfprice.llm.texts import mix

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Size of the reduced alphabet. More symbols mean more lookups and fewer false pairs.
SYMBOLS = 8
#: Words that a task takes at a time; each has about five lookups for each of its letters.
TASK_WORDS = 20_000

_CODES = mix(np.arange(SYMBOLS), 7)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))


def words_of(docs: DataFrame) -> DataFrame:
    """Every word of every text, repeats included: doc_id and word (A-Z in lower case).

    A word is a run of Latin letters; null and empty texts have none.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _reduced_keys(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the reduced words, and of the words one edit away with the number of the word they come from.

    Two words of equal length and one different symbol are found from the one with the smaller
    symbol; two whose lengths differ by one, from the longer. So each pair has exactly one lookup.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    powers = np.full(int(sizes.max(initial=0)) + 1, np.uint64(_FACTOR))
    powers[0] = 1
    power = np.cumprod(powers, dtype=np.uint64)[np.arange(len(letters)) - starts[word]]
    symbol = (letters % SYMBOLS).astype(np.int64)
    part = _CODES[symbol] * power
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)])
    whole = sums[ends] - sums[starts]
    before = sums[:-1] - sums[starts][word]
    shorter = before + (whole[word] - before - part) * _INVERSE
    fresh = np.ones(len(letters), bool)  # leaving out either of two equal neighbours gives the same word
    fresh[1:] = (symbol[1:] != symbol[:-1]) | (word[1:] != word[:-1])
    keys, origins = [shorter[fresh]], [word[fresh]]
    for step in range(1, SYMBOLS):
        can = symbol + step < SYMBOLS
        changed = _CODES[symbol[can] + step] - _CODES[symbol[can]]
        keys.append(whole[word[can]] + changed * power[can])
        origins.append(word[can])
    return whole, np.concatenate(keys), np.concatenate(origins)


def _reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, _, _ = _reduced_keys(batch.column("word").to_pylist())
        yield pa.record_batch([pa.array(keys.view(np.int64)), batch.column("id")], ["key", "other_id"])


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lookups of each word; its own reduced form is among them, for words that only the reduction makes equal."""
    for batch in batches:
        for at in range(0, len(batch), 2_000):
            rows = batch.slice(at, 2_000)
            own, keys, origins = _reduced_keys(rows.column("word").to_pylist())
            ids = rows.column("id").to_numpy()
            for key, of, same in ((own, ids, True), (keys, ids[origins], False)):
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(of), pa.array(np.full(len(of), same))],
                                      ["key", "id", "same"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced character.

    `words` holds id (unique), word (unique, not empty) and n, and is read several times, so it
    should be a stored table. Each pair has one row: a, b (ids), a_word, b_word, a_n and b_n.
    """
    tasks = words.count() // TASK_WORDS + 1
    spread = words.select("id", "word").repartition(tasks, "id")
    lookups = spread.mapInArrow(_edited, "key long, id long, same boolean")
    reduced = spread.mapInArrow(_reduced, "key long, other_id long")
    hits = (lookups.join(reduced.hint("shuffle_hash"), "key")
            .where("id <> other_id AND (NOT same OR id < other_id)").select("id", "other_id"))
    a, b = (words.select(F.col("id").alias(i), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n"))
            for side, i in (("a", "id"), ("b", "other_id")))
    return (hits.join(a, "id").join(b, "other_id")
            .where(F.levenshtein("a_word", "b_word", 1) == 1)
            .select(F.col("id").alias("a"), F.col("other_id").alias("b"), "a_word", "b_word", "a_n", "b_n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: word and root. Each turn doubles the steps taken.

    A form is several times as frequent as its word, so chains are short and never close.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Give each word the frequent word that it is probably a variant of.

    `words` has one row for each occurrence, in a column word; nulls don't count. Words of at
    least `min_letters` characters and `min_count` occurrences take part. A word's form is the
    most frequent word one edit away (ties: the first in code point order), if that one occurs
    at least `ratio` (2 or more) times as often.

    Returns word, form (null if none), root (the last form reached from the word; the word itself
    without a form), n (occurrences), n_near (words one edit away) and form_n.
    """
    counted = (words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= min_count).withColumn("id", F.monotonically_increasing_id()))
    counted = stored(counted, "spelling_words")
    sides = F.array(F.struct(F.col("a").alias("id"), (-F.col("b_n")).alias("less"), F.col("b_word").alias("form")),
                    F.struct(F.col("b").alias("id"), (-F.col("a_n")).alias("less"), F.col("a_word").alias("form")))
    best = (near_words(counted).select(F.inline(sides)).groupBy("id")
            .agg(F.count("*").alias("n_near"), F.min(F.struct("less", "form")).alias("best")))
    takes = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(counted.join(best, "id", "left").select(
        "word", F.when(takes, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(takes, -F.col("best.less")).alias("form_n")), "spelling_forms")
    roots = _with_roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
