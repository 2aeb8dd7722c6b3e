"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.sources.storage import new_run_dir

BROADCAST_ROWS = 500_000


def broadcast_if_small(keys: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A table of a few number columns, marked for broadcast if it has at most `most` rows.

    Beyond that Spark shuffles both sides; the result is the same.
    """
    few = keys.limit(most + 1).count() <= most
    return F.broadcast(keys) if few else keys


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back from there.

    Cuts lineage as a checkpoint does; columns of numbers take about a third of the space.
    """
    folder = new_run_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
