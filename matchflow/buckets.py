"""Read and write tables bucketed by `id`, so that a join on `id` shuffles only the other side.

Spark keeps bucketing metadata in its catalog. Here the bucket count is stored in a sidecar marker file
instead, so that any session can read the table as bucketed, with or without a metastore.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchflow import files


def write_bucketed(df: DataFrame, path: str, buckets: int) -> None:
    """Write a new bucketed Parquet directory. Input with `buckets` partitions by `id` yields one file per bucket."""
    spark = df.sparkSession
    with _temp_table_name(spark) as table_name:
        writer = df.write.bucketBy(buckets, "id").sortBy("id")
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    files.create_empty_file(spark, f"{path}.buckets/{buckets}")


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return a table's bucket count, or None if it is not bucketed."""
    return next(map(int, files.list_names(spark, f"{path}.buckets")), None)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read a table written by `write_bucketed`, exposing its bucketing to the query planner."""
    escaped_path = re.sub(r"['\\]", r"\\\g<0>", files.qualify_path(spark, path))
    bucket_spec = f"CLUSTERED BY (id) SORTED BY (id) INTO {buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Its files and plans that read it remain valid."""
    table_name = f"matchflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
