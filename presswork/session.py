"""Session helpers: shared work folders and scoped configuration changes."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

WORK_ROOT_CONF = "presswork.work.root"


# Folders that this process made, the only ones it ever removes.
_made: set[str] = set()
# Copies of the job that is running, which go when it ends.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes between steps.

    Uses ``presswork.work.root`` when set, else the cluster's ``spark.checkpoint.dir``, else
    the warehouse. Never a folder that only one machine sees, unless a local session has one.
    """
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = spark.conf.get(WORK_ROOT_CONF, None) or ckpt or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_dir(path: str) -> str:
    """Note ``path`` as a folder that this process makes, so that it may remove it later."""
    _made.add(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the work root for one run of a job."""
    return new_dir(f"{work_root(spark)}/presswork/{name}-{uuid.uuid4().hex[:12]}")


def remove_dir(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process made; any other is left alone, and the answer is False."""
    if path not in _made:
        return False
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made.discard(path)
    return True


@contextlib.contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the copies that ``cut_lineage`` makes within the block when it ends.

    For jobs that publish their result: what they return must not read a copy.
    """
    copies: list[str] = []
    token = _copies.set(copies)
    try:
        yield
    finally:
        _copies.reset(token)
        for path in copies:
            remove_dir(spark, path)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in a new folder of the shared work area and read it back.

    Used between the fit and apply passes of multi-pass jobs: later passes, and any
    recomputation after a lost executor, start from these files instead of the raw
    extracts. Unlike an unpersisted ``checkpoint()``, the rows are computed once, and
    the later passes read only the columns they use. See ``working_copies`` for how long
    the files stay.
    """
    path = fresh_dir(df.sparkSession, name)
    if (copies := _copies.get()) is not None:
        copies.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of a block and restore the old values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def sizing(input_bytes: int, target_partition_mb: int = 128, cores: int | None = None) -> dict[str, str]:
    """Suggested settings so that scan splits and shuffle partitions fit executor memory.

    Scan splits of ``target_partition_mb``; an initial shuffle partition count of about
    one partition per target size of input (at least twice the cores, at most 100,000),
    which adaptive execution then coalesces to its advisory size; skew-join splitting on.
    Apply them with ``scoped_conf`` around a job, or set them when creating the session.
    """
    target = target_partition_mb * 2**20
    partitions = max(2 * (cores or 1), min(100_000, -(-input_bytes // target)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
