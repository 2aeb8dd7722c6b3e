"""Substring matching of texts against a table of patterns.

Configuration tables of rules and blocked terms are small and fixed; when
their size is checked below a bound they are inlined as literal expressions,
so every row is matched in a narrow projection with no join and no shuffle.
Beyond the bound, an exact shuffled join on leading k-grams is used: each
text emits its k-grams with positions (bounded by its length), each pattern
its first k characters, and candidate pairs are verified in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.config import MAX_INLINE_ROWS


def small_rows(table: DataFrame, max_rows: int = MAX_INLINE_ROWS):
    """Rows of ``table`` if it has at most ``max_rows`` rows, else None."""
    rows = table.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def substring_pairs(texts: DataFrame, key_cols: list[str], text: Column,
                    patterns: DataFrame, pattern_col: str) -> DataFrame:
    """All (key, pattern row) pairs where the pattern occurs in ``text``.

    Exact for any pattern-table size; used when the table is too large to
    inline. ``text`` should already be lower-cased if matching ignores case.
    """
    k_min = patterns.agg(F.min(F.length(pattern_col))).first()[0] or 1
    k = max(1, min(int(k_min), 8))
    t = texts.select(*key_cols, text.alias("_text"))
    n = F.length("_text") - F.lit(k) + 1
    grams = (t.withColumn("_pos", F.explode(F.when(n >= 1, F.sequence(F.lit(1), n))
                                             .otherwise(F.array().cast("array<int>"))))
              .withColumn("_gram", F.substring(F.col("_text"), F.col("_pos"), k)))
    pats = patterns.withColumn("_gram", F.substring(F.col(pattern_col), 1, k))
    hits = (grams.join(pats, "_gram")
                 .where(F.substring(F.col("_text"), F.col("_pos"), F.length(pattern_col))
                        == F.col(pattern_col)))
    return hits.drop("_gram", "_pos", "_text").dropDuplicates([*key_cols, *patterns.columns])
