"""Reading and writing the stored tables and feeds.

Tables are Parquet folders (or single files) named ``<root>/<name>.parquet``.
The product feed is also accepted as UTF-8 JSON Lines, the format the
extraction job writes.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice import schemas

log = logging.getLogger(__name__)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; the declared schema is applied when known, which
    also spares reading file footers to infer it."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def _scan_feed(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read.schema(schemas.PRODUCT_FEED)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").option("encoding", "UTF-8").json(path)
    return reader.parquet(path)


def read_product_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the product feed with its declared schema, in ascending ``seq``.

    The feed is read whole or not at all: nothing is trimmed, cast or dropped,
    and a feed that is missing or damaged anywhere gives no rows and a logged
    reason. One pass over the feed makes sure of that before it is used.
    """
    names = schemas.PRODUCT_FEED.fieldNames()
    try:
        feed = _scan_feed(spark, path, fmt).select(*names)
        feed.agg(F.bit_xor(F.xxhash64(*names))).first()
        return feed.orderBy("seq")
    except (PySparkException, Py4JJavaError) as error:
        log.warning("product feed at %s can't be read: %s", path, str(error).split("\n")[0])
    return spark.createDataFrame([], schemas.PRODUCT_FEED)


def write_product_feed(df: DataFrame, path: str) -> DataFrame:
    """Write product records as a feed at ``path``, a new folder, and return the feed read back.

    The records, with ``seq``, their arrival order, are written as UTF-8 JSON Lines. A feed is
    replaced by handing readers the new folder, so an earlier feed is never read in part, and
    nothing of it is in the new one.
    """
    names = schemas.PRODUCT_FEED.fieldNames()
    (df.select(*names).write.mode("errorifexists").option("encoding", "UTF-8")
       .option("ignoreNullFields", "false").json(path))
    return _scan_feed(df.sparkSession, path, "json").select(*names).orderBy("seq")


def append_table(batch: DataFrame, path: str) -> DataFrame:
    """Append a batch of rows to a stored Parquet table and scan it back.

    Existing files are never rewritten: the write only adds new files, so
    rows stored earlier are neither changed nor removed.
    """
    target_cols = None
    try:
        target_cols = batch.sparkSession.read.parquet(path).columns
    except AnalysisException:
        pass
    out = batch.select(*target_cols) if target_cols else batch
    out.write.mode("append").parquet(path)
    return batch.sparkSession.read.parquet(path)


def read_rate_feed(feed: DataFrame, start: str = "2015-01-01", end: str = "2024-12-31") -> DataFrame:
    """Landed rate elements whose month falls in ``[start, end]``.

    ``data`` parses as d/M/yyyy (one or two digits for day and month) or as
    yyyy-MM-dd; rows that don't parse are left out. ``data`` and ``valor``
    are kept as given and ``month`` is the parsed date.
    """
    from shelfprice.functions.parse import parse_feed_date

    month = parse_feed_date(F.col("data"))
    return (feed.select("batch_id", "seq", "series", "data", "valor", month.alias("month"))
                .where(F.col("month").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))))
