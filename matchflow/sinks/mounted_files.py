"""Write and list large numbers of small files on a local or mounted disk, using direct I/O in Spark tasks.

Without its native library, Hadoop spawns a `chmod` process for every directory and file it creates on such
a disk, and Spark keeps the name of every input file in driver memory. As with Spark's own `file:` paths,
the disk must be mounted at the same path on all executors.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from matchflow import files
from matchflow.session import shuffle_partitions

_NAMES_PER_BATCH = 10_000


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for `path`, or None if it is not on the `file:` file system."""
    scheme, _, local_path = files.qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def write_files(lines: DataFrame, root: str, file_name: str) -> None:
    """Create `root` and write the binary `line` values of each `folder` to `<root>/<folder>/<file_name>`.

    A folder's lines must be contiguous within a single partition. Each file is written under a temporary
    name and renamed atomically, so task retries are idempotent.
    """

    def concat_lines_by_folder(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        runs = pc.run_end_encode(batch["folder"])
        grouped = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"]
        )
        return zip(
            runs.values.to_pylist(),
            pc.binary_join(grouped, pa.scalar(b"", batch["line"].type)).to_pylist(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}"
        for folder, chunks in groupby(
            chain.from_iterable(map(concat_lines_by_folder, batches)), itemgetter(0)
        ):
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            with open(f"{root}/{folder}/{temp_name}", "xb") as file:
                file.writelines(map(itemgetter(1), chunks))
            os.replace(file.name, f"{root}/{folder}/{file_name}")
        yield from ()

    os.makedirs(root)
    lines.mapInArrow(write_partition, "folder string").write.format("noop").mode(
        "append"
    ).save()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the `path` of each file in the subdirectories of `root`, skipping those Spark treats as hidden."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for folder in batch["path"].to_pylist()
            for entry in os.scandir(folder)
        )
        paths = (
            entry.path for entry in entries if not entry.name.startswith((".", "_"))
        )
        while path_batch := list(islice(paths, _NAMES_PER_BATCH)):
            yield pa.record_batch({"path": path_batch})

    # An RDD has no size statistics. With a one-row table, the planner would underestimate the listing and broadcast it.
    root_df = spark.sparkContext.parallelize([(root,)], 1).toDF("path string")
    folders = root_df.mapInArrow(list_children, root_df.schema).repartition(
        shuffle_partitions(spark), "path"
    )
    return folders.mapInArrow(list_children, root_df.schema)
