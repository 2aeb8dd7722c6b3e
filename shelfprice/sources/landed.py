"""Readers for raw landed files: JSON arrays as an API or a crawler writes them.

Each file is one payload: a JSON array of flat objects. Files are read whole
(one payload is bounded by what one response holds), parsed with
``from_json`` and exploded with their position, so arrival order is the
file's name and then the element's position in it. A file that does not
parse as an array contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice import schemas
from shelfprice.functions.ordering import with_position

RATE_ELEMENT = "array<struct<data:string,valor:string>>"
FEED_ELEMENT = ("array<struct<categoria:string,nome:string,marca:string,preco:decimal(18,2),"
                "volume:string,preco_por_kg:decimal(18,2),url:string>>")


def _elements(spark: SparkSession, path: str, element_schema: str) -> DataFrame:
    files = (spark.read.text(path, wholetext=True)
                  .select(F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_modification_time").alias("landed_at"), "value"))
    parsed = files.select("file", "landed_at", F.from_json("value", element_schema).alias("items"))
    return parsed.select("file", "landed_at", F.posexplode("items").alias("position", "item"))


def read_rate_payloads(spark: SparkSession, path: str, series: str) -> DataFrame:
    """Landed monthly rate payloads (``[{"data": ..., "valor": ...}, ...]``) as
    rate-feed rows of one series: one batch per file, ``seq`` its position.

    ``batch_id`` numbers the files in name order; ``landed_at`` is the file's
    modification time.
    """
    elems = _elements(spark, path, RATE_ELEMENT)
    batches = with_position(elems.select("file").distinct(), ["file"], "batch_id", start=1)
    return (elems.join(batches, "file")
                 .select(F.col("batch_id").cast("long"), F.col("position").cast("int").alias("seq"),
                         F.lit(series).alias("series"), F.col("item.data").alias("data"),
                         F.col("item.valor").alias("valor"), "landed_at"))


def read_feed_arrays(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Product feed files written as JSON arrays, in arrival order.

    ``seq`` numbers the records consecutively by file name, then position.
    """
    elems = _elements(spark, path, FEED_ELEMENT)
    numbered = with_position(elems, ["file", "position"], "seq", start=1)
    return numbered.select(F.col("seq").cast("long"), F.lit(store).cast("string").alias("store"),
                           *[F.col(f"item.{c}").alias(c) for c in
                             ["categoria", "nome", "marca", "preco", "volume", "preco_por_kg", "url"]]
                           ).select(*schemas.PRODUCT_FEED.fieldNames())
