"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution coalesces small shuffle
# partitions and splits skewed ones at run time; UTC keeps dates reproducible.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rillet", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` applied (caller settings win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local-mode session without it gets a
    fresh folder of its own; a cluster session must name a shared folder, because a
    machine-local folder is invisible to other executors.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="rillet-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "rillet", name, uuid.uuid4().hex)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Within this context Spark lists many folders with a few tasks per core, not with a task for
    each folder, which takes far longer than the listing itself."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def reliable_checkpoint(df):
    """Cut lineage by writing ``df`` as a Parquet table in a new folder below the shared
    checkpoint folder and reading it back.

    The result is computed exactly once and survives the loss of any executor; unlike an
    RDD checkpoint of an uncached plan it is not computed a second time for the write, and
    the columnar file is cheap to re-read.
    """
    spark = df.sparkSession
    path = run_dir(spark, "pinned")
    df.write.parquet(path)
    return spark.read.parquet(path)
