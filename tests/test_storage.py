"""Tests for scratch storage, versioned output folders and CSV files."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from matchflow.scratch import (
    materialize_concurrently,
    release,
    scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from matchflow.sinks.csv_files import csv_writer, read_csv
from matchflow.sinks.editions import VersionedFolder
from tests.support import create_df


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def make_fake_cluster_session(settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_files = [
            to_local_path(df.inputFiles()[0])
            for df in materialize_concurrently(spark.range(3), spark.range(4))
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.parent.exists() for file in scoped_files)
    assert to_local_path(outer_folder).exists()


def test_only_committed_versions_are_visible(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with versions.writing() as first_version:
        pass
    with pytest.raises(RuntimeError), versions.writing():
        raise RuntimeError
    assert versions.published() == {"00000001": first_version}
    with versions.writing() as second_version:
        assert versions.latest() == first_version
    assert versions.latest() == second_version


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    alphabet = [
        '"',
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "\0",
        "\x85",
        " ",
        "\ufeff",
        "😀",
    ]
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in "abc")
        for _ in range(3000)
    ]
    csv_writer(create_df(spark, "a string, b string, c string", rows)).save(
        str(tmp_path / "out")
    )
    assert sorted(
        map(tuple, read_csv(spark, str(tmp_path / "out"), "abc").collect())
    ) == sorted(rows)


def test_release_deletes_files_only_for_materialized_dataframes(spark):
    retained_df, released_df = materialize_concurrently(spark.range(3), spark.range(4))
    files = [to_local_path(df.inputFiles()[0]) for df in (retained_df, released_df)]
    release(released_df, spark.read.parquet(str(files[0].parent)))
    assert [file.exists() for file in files] == [True, False]
