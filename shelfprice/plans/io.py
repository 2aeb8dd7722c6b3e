"""Source and sink jobs: feed round trips, appends and category seeding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice import schemas
from shelfprice.config import DEFAULT_CATEGORIES
from shelfprice.sources.storage import new_run_dir
from shelfprice.sources.tables import Tables, append_table, table_path
from shelfprice.sources.tables import read_product_feed as _read_feed
from shelfprice.sources.tables import write_product_feed as _write_feed


def read_product_feed(spark: SparkSession, root: str) -> DataFrame:
    """The product feed with its declared schema, in ascending seq."""
    return _read_feed(spark, table_path(root, "product_feed"))


def write_product_feed(spark: SparkSession, root: str) -> DataFrame:
    """The stored feed written as JSON Lines and read back."""
    return _write_feed(Tables(spark, root).product_feed, new_run_dir(spark, "write_product_feed") + "/feed")


def append_batch(spark: SparkSession, stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stage ``stored`` as a table in a fresh folder, append ``batch`` and read it back."""
    path = new_run_dir(spark, "append_table") + "/table"
    stored.write.mode("errorifexists").parquet(path)
    return append_table(batch, path)


def seed_categories(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The category table, seeded with the eight defaults only if it is empty.

    A table with any row is returned unchanged, even if partial; only an
    empty table causes a write (to ``target``, a fresh folder by default).
    """
    existing = Tables(spark, root).basket_categories
    return seed_category_table(existing, target or new_run_dir(spark, "seed_categories") + "/basket_categories")


def seed_category_table(existing: DataFrame, target: str) -> DataFrame:
    """Write the default categories to ``target`` when ``existing`` is empty."""
    if not existing.isEmpty():
        return existing.select(*schemas.BASKET_CATEGORIES.fieldNames())
    spark = existing.sparkSession
    defaults = spark.createDataFrame(DEFAULT_CATEGORIES, schemas.BASKET_CATEGORIES)
    defaults.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
