"""Session-level helpers: shared work folders and session settings.

Jobs that cut lineage, keep streaming checkpoints or stage intermediate tables
write under the shared folder the cluster names in ``spark.checkpoint.dir``.
Where a session names none, they use a folder inside its warehouse, which the
driver and the executors share as well; never a machine-local temporary folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder: ``spark.checkpoint.dir``, else one in the warehouse."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
    return path


def enable_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared folder and return it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    return shared_dir(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh shared folder and read it back.

    This cuts lineage like a checkpoint and gives the optimiser the table's true
    size, so later joins are planned by it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
