"""Scratch directories on storage shared by all executors."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from closebell.sources import files

_intermediate_dirs: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "step_folders"
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without. It gets a temporary one that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="closebell-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/closebell/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit
    from column pruning, and Spark knows the actual size when it chooses a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    _intermediate_dirs.get([]).append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block."""
    created_dirs: list[tuple[SparkSession, str]] = []
    token = _intermediate_dirs.set(created_dirs)
    try:
        yield
    finally:
        _intermediate_dirs.reset(token)
        for spark, path in created_dirs:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate outputs."""
    outer_dirs = _intermediate_dirs.get([])
    with temporary_steps():
        result_df = materialize(build_fn())
        outer_dirs.append(_intermediate_dirs.get().pop())
    return result_df
