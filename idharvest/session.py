"""Session helpers: table loading, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables smaller than this many rows may be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def workers_import(spark: SparkSession) -> None:
    """Let Python workers import this library from the folder that the driver has it in, if it isn't installed for them."""
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", here)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table `<root>/<name>.parquet`."""
    workers_import(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, registered as the session's checkpoint folder.

    On a cluster this setting names a folder every executor can reach and it is
    used as is. When it is unset, a local session gets a fresh folder; a cluster has
    no folder that every machine can reach, so the job stops there.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if current.isPresent():
        return str(current.get()).rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        conf = tempfile.mkdtemp(prefix="idharvest-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", conf)
    spark.sparkContext.setCheckpointDir(conf)
    return str(jsc.getCheckpointDir().get()).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the shared folder, for one run's output."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(os.path.dirname(path.replace("file:", "")), exist_ok=True)
    return path


def broadcast_if_small(df: DataFrame, max_rows: int, bound: int | None = None) -> DataFrame:
    """Mark `df` for broadcast when its row count is known to be at most `max_rows`.

    `bound` is a proven upper bound on the row count (for instance a product of
    small table sizes); when it is not given the rows are counted. Above the
    limit the frame is returned unchanged and adaptive execution picks a
    shuffle join, splitting skewed partitions at run time.
    """
    n = bound if bound is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster's cores when the input arrived in fewer partitions.

    A large input scan already has more partitions than cores and is returned
    unchanged; a small one (a table stored as a single row group, say) would
    otherwise leave every core but one idle during the regex work.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
