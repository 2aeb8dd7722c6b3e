"""Text helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(col: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def _plain_letters() -> tuple[str, str]:
    """Accented letters of the Latin and Greek blocks, and their base letters, place by place."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))[0]) for c in [*range(0xC0, 0x250), *range(0x386, 0x3CF),
                                                                         *range(0x1E00, 0x1F00)]
             if unicodedata.normalize("NFD", chr(c))[0] != chr(c)]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def folded(col: Column) -> Column:
    """Text without case and accents, for comparing names; combining marks are dropped."""
    return F.lower(F.translate(F.regexp_replace(col, r"\p{Mn}+", ""), *_plain_letters()))


def words_of(col: Column) -> Column:
    """The runs of letters and digits in a text, in order."""
    return F.regexp_extract_all(col, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shortest_decimal_text(col: Column) -> Column:
    """Shortest decimal text of a double, without exponent, keeping one
    fractional digit (``5.0``, ``0.9``, ``0.0005``)."""
    text = col.cast("string")
    plain = F.when(text.contains("E"), text.try_cast("decimal(38,18)").cast("string")).otherwise(text)
    return F.regexp_replace(plain, r"(\.\d*?\d)0+$", "$1")


def computed(df):
    """Pass every column through a one-row generator.

    Filters on costly derived columns (parsed JSON, regex results) would
    otherwise be pushed below the projections that compute them, with each
    alias inlined into the predicate, so the work would run twice. Above a
    generator the filter stays where it is written.
    """
    from pyspark.sql import functions as F

    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def spread_for_parsing(df):
    """Give CPU-heavy per-row parsing at least one partition per core.

    Meant for a plain scan: of a joined frame, counting the partitions would run the join.
    A scan with fewer partitions than the cluster's default parallelism (a
    few large files or row groups) is spread round-robin first; a large,
    well-split scan is left as it is, so no shuffle is added at scale.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
