"""Where jobs keep the tables they write.

Jobs never invent a local scratch folder: they write under the folder the
cluster names in ``spark.checkpoint.dir`` (the same shared folder that
reliable checkpoints use), one fresh sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and written tables")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shelfprice/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used before a table is appended to, so that the rows decided before the
    write are exactly the rows written, and so that a lost executor
    re-reads the checkpoint instead of re-deciding.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
