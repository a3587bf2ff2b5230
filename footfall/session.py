"""Session helpers: durable intermediate storage and recommended settings.

Jobs that reuse an intermediate result many times (the model frame feeds three
fits and several reports) cut its lineage with a reliable checkpoint. The
checkpoint folder is the cluster's shared ``spark.checkpoint.dir``; it is read
from the session and never invented here, so data never lands on a
machine-local path of one executor.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. They are not applied automatically;
# pass them to SparkSession.builder.config(map=...) when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Keyed streaming state (one flag per review id) grows with the history;
    # RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def _ensure_checkpoint_dir(spark: SparkSession) -> bool:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return True
    root = shared_root(spark)
    if root:
        sc.setCheckpointDir(root)
        return True
    return False


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a shared checkpoint folder the rows are written there (they survive
    executor loss). Without one, the rows are persisted to memory and disk,
    which Spark recomputes from lineage if an executor is lost.
    """
    if _ensure_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep it as a Parquet table and return that table.

    Unlike the rows of ``materialize``, a stored table is read column by column
    and filters reach its scan. Its partitions are not those of ``df``. Without
    a shared folder this is ``materialize``.
    """
    root = shared_root(df.sparkSession)
    if not root:
        return materialize(df)
    path = f"{root}/footfall/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for the output tables of one input folder.

    Under the shared checkpoint folder when one is configured, else under the
    session's table warehouse (``spark.sql.warehouse.dir``).
    """
    root = shared_root(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return "/".join([root, "footfall", dataset_key(data_dir), *parts])
