"""Global numbering and ranking without funnelling rows through one task.

A window with no ``partitionBy`` sorts every row in a single task. These
helpers range-partition instead: each partition is numbered locally and a
per-partition offset (one row per partition, so its size is bounded by the
partition count and safe to broadcast) turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.sources.storage import materialize


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(df: DataFrame, order_cols: list[str], out_col: str,
                  start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``start`` + 0-based rank of the row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely, so the numbering is
    consecutive, gap-free and deterministic. The range-partitioned, locally
    sorted rows are checkpointed so that the partition of every row is fixed
    before offsets are computed.
    """
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_pid", F.spark_partition_id())
                # documented layout: partition id in the upper bits, row index below
                .withColumn("_rix", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("long"), 33)))
    ranged = materialize(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out_col, F.lit(start) + F.col("_off") + F.col("_rix"))
                  .drop("_pid", "_rix", "_off"))


def with_rank(df: DataFrame, key: str, out_col: str = "rank",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1 + number of rows with a smaller ``key`` (ties share a rank).

    Equal keys are first collapsed to one row with their count (a
    pre-aggregated shuffle), so a key held by many rows stays one row while
    the running counts are computed.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    n = _partitions(df, num_partitions)
    ranged = materialize(counts.repartitionByRange(n, key)
                               .withColumn("_pid", F.spark_partition_id()))
    part_sums = ranged.groupBy("_pid").agg(F.sum("_n").alias("_pn"))
    offsets = part_sums.select(
        "_pid",
        F.coalesce(F.sum("_pn").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (ranged.join(F.broadcast(offsets), "_pid")
                   .select(key, (F.lit(1) + F.col("_off")
                                 + F.coalesce(F.sum("_n").over(local), F.lit(0))
                                 ).cast("int").alias(out_col)))
    return df.join(ranks, key, "left")


def exact_median(df: DataFrame, by: list[str], value: str, out_col: str = "median") -> DataFrame:
    """Per group, the exact median of a decimal column: the mean of the two middle values if even.

    Equal values are counted on every partition first, so a group costs the tasks after the
    shuffle no more than its distinct values, however many rows it has. Nulls don't count.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    placed = (counts.withColumn("_to", F.sum("_n").over(group.orderBy(value)))
                    .withColumn("_all", F.sum("_n").over(group)))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1

    def holds(place):
        return (F.col("_to") >= place) & (F.col("_to") - F.col("_n") < place)

    middle = placed.where(holds(low) | holds(high))
    return middle.groupBy(*by).agg(((F.min(value) + F.max(value)) / 2).alias(out_col))
