"""Write and read one sorted CSV report per facility, of any size, in `<folder>/facility=<URL-encoded id>/`.

An id that is too long for a directory name is replaced by its digest and recorded in the lookup table `<folder>_ids`.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from matchflow import files
from matchflow.layouts import DEFAULT_LAYOUT, Layout
from matchflow.plans.reports import cell_column_names
from matchflow.session import is_local, shuffle_partitions, using_settings
from matchflow.sinks.csv_files import (
    count_mounted_csv_lines,
    csv_line,
    csv_writer,
    read_csv,
    read_mounted_csv,
)
from matchflow.sinks.mounted_files import list_files, mounted_path, write_files

_ROW_ORDER = ["previously_sent", "candidate_id"]
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's escaping can triple the length of a name, and file systems limit names to 255 characters.
_MAX_NAME_LENGTH = 80
# This character never appears in a URL-encoded id.
_DIGEST_MARKER = "~"


def write_reports(
    rows: DataFrame, recipients: DataFrame, layout: Layout, folder: str
) -> bool:
    """Write `plans.reports.report_rows` output, new candidates first, and return whether all row counts match.

    `recipients` must have one row per facility in `rows`, with its expected `match_count`. The header is
    written as a data row that sorts first, so labels do not have to be valid column names.
    """
    spark = rows.sparkSession
    labels = [
        F.lit(label).alias(name)
        for name, (_, label) in zip(cell_column_names(layout), layout)
    ]
    # Each header adds its match count and each row subtracts one, so complete reports sum to zero.
    # Weighting by a facility hash stops extra rows in one report from offsetting missing rows in another.
    checksum = F.sum(
        F.coalesce("match_count", F.lit(-1)).cast("decimal(19, 0)")
        * F.hash("facility").bitwiseOR(1)
    )
    has_digests = F.bool_or(F.col("facility").startswith(_DIGEST_MARKER))
    observation = Observation()
    root = mounted_path(spark, folder)
    # A serialized CSV line is much smaller to shuffle and sort than separate cells, each with padding and an offset.
    content_columns = (
        [csv_line(cell_column_names(layout)).alias("line")]
        if root
        else cell_column_names(layout)
    )
    sorted_rows = (
        rows.unionByName(
            recipients.select("facility_id", "match_count", *labels),
            allowMissingColumns=True,
        )
        .select(
            _folder_name().alias("facility"),
            "match_count",
            *_ROW_ORDER,
            *content_columns,
        )
        .repartition(shuffle_partitions(spark), "facility")
        .observe(observation, checksum.alias("owed"), has_digests.alias("has_digests"))
        .sortWithinPartitions("facility", *_ROW_ORDER)
        .drop("match_count", *_ROW_ORDER)
    )
    if root:
        write_files(
            sorted_rows.select(_partition_folder().alias("folder"), "line"),
            root,
            "report.csv",
        )
    else:
        writer = csv_writer(sorted_rows).options(
            header=False, maxRecordsPerFile=0, **_small_file_write_settings(spark)
        )
        writer.partitionBy("facility").save(folder)
    if observation.get["has_digests"]:
        id_lookup = recipients.select(_folder_name().alias("facility"), "facility_id")
        id_lookup.filter(F.col("facility").startswith(_DIGEST_MARKER)).write.parquet(
            f"{folder}_ids"
        )
    return not observation.get["owed"]


def list_report_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report `location` for each `facility_id`, without opening any report file."""
    if root := mounted_path(spark, folder):
        listing = list_files(spark, root).withColumn("location", _mounted_file_path())
    else:
        with _limit_listing_parallelism(spark):
            listing = spark.read.format("binaryFile").load(
                folder, recursiveFileLookup=True
            )
        listing = listing.select("path", _input_file_path().alias("location"))
    report_files = listing.withColumn("facility", _extract_partition_value())
    return _with_facility_id(report_files, folder).select("facility_id", "location")


def read_report_lines(
    spark: SparkSession,
    folder: str,
    layout: Layout = DEFAULT_LAYOUT,
    of: DataFrame | None = None,
) -> DataFrame:
    """Read all report lines as `facility_id`, `file`, `row_no` (0 for the header) and the cell columns.

    If `of` is given, return only the reports for its `facility_id` values. On a mounted disk, files are pruned
    by path, so no other report is opened and no lines are shuffled.
    """
    if root := mounted_path(spark, folder):
        # Repartition explicitly, or AQE would size the read tasks by the path strings rather than the file contents.
        selected = _filter_by_facility(
            _list_mounted_reports(spark, root, folder), of
        ).repartition(shuffle_partitions(spark), "path")
        lines = read_mounted_csv(selected, cell_column_names(layout))
        return lines.select(
            "facility_id",
            _mounted_file_path().alias("file"),
            "row_no",
            *cell_column_names(layout),
        )
    with _limit_listing_parallelism(spark):
        lines = read_csv(
            spark, folder, [*cell_column_names(layout), "facility"], skip_header=False
        )
    # Each file is read by a single task, so the generated ids follow line order.
    indexed_lines = lines.select(
        "*",
        _input_file_path().alias("file"),
        F.monotonically_increasing_id().alias("line"),
    )
    row_no = (
        F.row_number()
        .over(Window.partitionBy("facility_id").orderBy("line"))
        .cast("long")
        - 1
    )
    selected = _filter_by_facility(_with_facility_id(indexed_lines, folder), of)
    return selected.select(
        "facility_id", "file", row_no.alias("row_no"), *cell_column_names(layout)
    )


def read_reports(
    spark: SparkSession,
    folder: str,
    layout: Layout = DEFAULT_LAYOUT,
    of: DataFrame | None = None,
) -> DataFrame:
    """Return `read_report_lines` without header rows, with the cell columns renamed to their layout fields."""
    lines = read_report_lines(spark, folder, layout, of).filter("row_no > 0")
    return lines.toDF("facility_id", "file", "row_no", *[field for field, _ in layout])


def report_lengths(
    spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count the rows in each `facility_id`'s report file, excluding the header, as `report_rows`."""
    if root := mounted_path(spark, folder):
        line_counts = count_mounted_csv_lines(
            _list_mounted_reports(spark, root, folder), cell_column_names(layout)
        )
    else:
        line_counts = (
            read_report_lines(spark, folder, layout)
            .groupBy("facility_id")
            .agg(F.count("*").alias("lines"))
        )
    return line_counts.selectExpr(
        "facility_id", "greatest(lines - 1, 0) AS report_rows"
    )


def _list_mounted_reports(spark: SparkSession, root: str, folder: str) -> DataFrame:
    report_files = list_files(spark, root).withColumn(
        "facility", _extract_partition_value()
    )
    return _with_facility_id(report_files, folder).select("facility_id", "path")


def _filter_by_facility(rows: DataFrame, of: DataFrame | None) -> DataFrame:
    return rows if of is None else rows.join(of, "facility_id", "left_semi")


def _small_file_write_settings(spark: SparkSession) -> dict[str, object]:
    return {
        # On a cluster, v2 lets tasks commit their own files; the driver would take hours to commit millions
        # of directories. In local mode, v1's directory renames are cheaper than creating each directory twice.
        "mapreduce.fileoutputcommitter.algorithm.version": 1 if is_local(spark) else 2,
        # Avoid writing a checksum file next to every report on a local or mounted disk.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": True,
    }


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    # By default, Spark starts one listing task per facility.
    parallelism = shuffle_partitions(spark)
    return using_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def _folder_name() -> Column:
    encoded = F.url_encode("facility_id")
    digest = F.concat(F.lit(_DIGEST_MARKER), F.sha2("facility_id", 256))
    return F.when(
        (F.length(encoded) > _MAX_NAME_LENGTH) | (encoded == _DEFAULT_PARTITION), digest
    ).otherwise(encoded)


def _partition_folder() -> Column:
    """Return the partition directory name that Spark's writers would use for the `facility` value."""
    escaped = F.replace(
        F.replace("facility", F.lit("%"), F.lit("%25")), F.lit("*"), F.lit("%2A")
    )
    return F.concat(
        F.lit("facility="),
        F.when(F.col("facility") != "", escaped).otherwise(_DEFAULT_PARTITION),
    )


def _extract_partition_value() -> Column:
    return _decode_path(
        F.nullif(
            F.regexp_extract("path", "/facility=([^/]*)/[^/]*$", 1),
            F.lit(_DEFAULT_PARTITION),
        )
    )


def _with_facility_id(df: DataFrame, folder: str) -> DataFrame:
    """Add `facility_id` by decoding the `facility` partition value or looking up its digest."""
    decoded = F.url_decode(F.coalesce("facility", F.lit("")))
    if not files.exists(df.sparkSession, f"{folder}_ids"):
        return df.withColumn("facility_id", decoded)
    id_lookup = df.sparkSession.read.parquet(f"{folder}_ids")
    return df.join(id_lookup, "facility", "left").withColumn(
        "facility_id", F.coalesce("facility_id", decoded)
    )


def _input_file_path() -> Column:
    """Return the current input file's path, URI-decoded so that Spark's readers accept it."""
    return _decode_path(F.input_file_name())


def _mounted_file_path() -> Column:
    return F.concat(F.lit("file://"), "path")


def _decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
