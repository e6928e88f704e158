"""Versioned multi-table outputs that are published atomically."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from matchflow import files


class VersionedFolder:
    """A folder of named versions, such as job runs or table snapshots.

    Each attempt writes to its own draft folder, `<name>.<random>`, and is published by creating an
    empty marker file of the same name in `_published`. An incomplete attempt is never published,
    so retries need no cleanup and files are never deleted while being read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def published(self) -> dict[str, str]:
        """Return a mapping of published version names to their folders, sorted by name.

        If several attempts publish the same version, the first to finish is used.
        """
        folders: dict[str, str] = {}
        for marker in files.list_names(self.spark, f"{self.root}/_published"):
            folders.setdefault(marker.rpartition(".")[0], f"{self.root}/{marker}")
        return dict(sorted(folders.items()))

    def latest(self) -> str:
        """Return the folder of the latest published version, ordered by name."""
        folders = list(self.published().values())
        if not folders:
            raise FileNotFoundError(f"nothing is published in {self.root}")
        return folders[-1]

    def draft(self, name: str | None = None) -> str:
        """Return a unique draft path for version `name`, which defaults to the next version number."""
        if name is None:
            name = f"{int(max(self.published(), default='0')) + 1:08d}"
        return f"{self.root}/{name}.{uuid.uuid4().hex[:12]}"

    def redraft(self, draft_path: str) -> str:
        """Return a new draft path for the same version as `draft_path`."""
        return self.draft(draft_path.rpartition("/")[2].rpartition(".")[0])

    def publish(self, draft_path: str) -> None:
        """Make a completed draft visible to readers by creating its marker file."""
        files.create_empty_file(
            self.spark, f"{self.root}/_published/{draft_path.rpartition('/')[2]}"
        )

    @contextmanager
    def writing(self, name: str | None = None) -> Iterator[str]:
        """Yield a draft path and publish it if the `with` block succeeds."""
        draft_path = self.draft(name)
        yield draft_path
        self.publish(draft_path)


def get_versioned_folder(
    spark: SparkSession, out_dir: str, dataset: str
) -> VersionedFolder:
    """The editions of one product in a job's output folder, which must be named."""
    if not out_dir:
        raise ValueError("an output folder is required")
    return VersionedFolder(spark, f"{out_dir.rstrip('/')}/{dataset}")
