"""Session construction and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "transitlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC wall-clock semantics.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` to
    the data (AQE coalesces small partitions and splits skewed ones).
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that persist intermediate tables or streaming state write below it,
    so that the files survive the loss of any executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every "
                "executor can reach")
        # In local mode the driver's disk is the only storage, so a private
        # temporary folder is as shared as any.
        found = tempfile.mkdtemp(prefix="transitlens-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end within the block leave no shuffle files.

    Otherwise these stay on the executors' disks until the driver happens to
    collect its garbage, so a job of many steps holds those of all steps.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df):
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Cuts the lineage before iterative or self-overwriting work (model
    fitting makes many passes over its input; a partition rewrite must not
    read the files it replaces).  Unlike ``checkpoint()``, which computes its
    input twice unless cached, this is one job, and the files survive
    executor loss.  What the job shuffled is removed when it ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    with _shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged(df) -> Iterator:
    """Like ``materialize``, for use within one step: the staging folder is
    removed when the block ends.

    Only the fresh folder made here is removed, so repeated steps (one per
    micro-batch) do not accumulate staging tables in the checkpoint folder.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    with _shuffles_removed(spark):
        df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
