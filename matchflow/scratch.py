"""Scratch folders and intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from matchflow.files import TemporaryFolder
from matchflow.session import is_local, run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_backing_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    spark.sparkContext.setCheckpointDir(
        TemporaryFolder(spark, tempfile.gettempdir()).path
    )
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    return _create_temp_folder(spark).path


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.discard)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created within the `with` block or decorated call."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss. It also gives the planner accurate size
    statistics and lets adaptive query execution (AQE) split skewed partitions in joins against it,
    which Spark does not do when the other side comes directly from an aggregate.
    """
    folder = _create_temp_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _backing_folders[materialized_df] = folder
    return materialized_df


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union any number of DataFrames returned by `materialize` in a single scan."""
    return (
        dfs[0]
        .sparkSession.read.schema(dfs[0].schema)
        .parquet(*[_backing_folders[df].path for df in dfs])
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, ignoring any others. Call only once no plan will read them."""
    for df in dfs:
        if folder := _backing_folders.pop(df, None):
            folder.discard()


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
