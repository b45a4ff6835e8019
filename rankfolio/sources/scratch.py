"""Materialize intermediate results on shared storage, so they are computed once and survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rankfolio.sources import filesystem

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local master may leave that setting out."""
    return filesystem.join(
        _get_shared_root(spark), f"rankfolio-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return filesystem.join(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def new_scoped_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    temp_dir = new_scratch_path(spark, prefix)
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    if (temp_dirs := _scope_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        temp_dirs.append(temp_dir)
    return filesystem.join(temp_dir, "files")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary directories this thread created in the block. They must not be read afterwards."""
    temp_dirs: list[str] = []
    token = _scope_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for temp_dir in temp_dirs:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, temp_dir)
            fs.delete(hadoop_path, True)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to a ``new_scoped_temp_path`` as Parquet and reading it back.

    Unlike ``checkpoint()``, this lets each reader prune columns and skip row groups, and it gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    return _materialize_to_parquet(df, new_scoped_temp_path(df.sparkSession, prefix))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session configures it explicitly."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result eagerly and clean up its temporary and shuffle files.

    Intended for operators whose result is much smaller than their intermediate data. The first argument must be a
    DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        result_path = new_scoped_temp_path(spark, "result")
        with scratch_scope(spark), _enable_shuffle_cleanup(spark):
            return _materialize_to_parquet(operator(df, *args, **kwargs), result_path)

    return wrapper
