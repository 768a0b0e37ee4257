"""Scratch storage under `spark.checkpoint.dir` that survives executor loss."""

import gc
import tempfile
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from careerlake.session import is_single_machine
from careerlake.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dirs: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="careerlake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _scratch_dirs:
        name = f"careerlake-{uuid4().hex}"
        _scratch_dirs[shared_dir] = Folder(spark, shared_dir).make_temporary_child(name)
    return f"{_scratch_dirs[shared_dir]}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, truncating its lineage."""
    return _write_and_reload(df, scratch_path(df.sparkSession, label), compression)


def _write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Force garbage collection so that Spark releases unreferenced broadcasts and shuffle files.

    The ContextCleaner detects them only after a full JVM GC, which Spark requests just once per
    `spark.cleaner.periodicGC.interval`. A long chain of queries would retain them all until then.
    """
    gc.collect()
    spark._jvm.System.gc()


class RollingCheckpoint:
    """Checkpoints for a sequence of steps in which each depends only on the previous result.

    At most two checkpoints are stored at a time, regardless of the number of steps.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, scratch_path(spark, label))
        self._steps = count()
        self._latest: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint."""
        path = self._folder.claim(f"step-{next(self._steps)}")
        checkpointed_df = _write_and_reload(df, path)
        if self._latest:
            self._folder.remove_if_claimed(self._latest)
        self._latest = path
        return checkpointed_df
