"""Export the fetched records as flat CSV sheets, with columns inferred from the data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.plans.documents import get_latest_documents, field_map
from matchflow.scratch import materialize, scratch_scope
from matchflow.session import run_concurrently
from matchflow.sinks.csv_files import csv_writer, read_csv
from matchflow.sinks.editions import get_versioned_folder
from matchflow.sources.pages import parse_pages

SHEETS = ("candidates", "facilities", "tracking", "needs")
MAX_COLUMNS = 100_000


@scratch_scope()
def update_sheets(pages: DataFrame, out_dir: str) -> str:
    """Publish a new export that supersedes the previous one, and return its folder.

    The export contains a CSV folder for each sheet in `SHEETS` with at least one field, plus a `headers` table.
    """
    spark = pages.sparkSession
    with get_versioned_folder(spark, out_dir, "sheets").writing() as folder:
        documents = get_latest_documents(
            parse_pages(pages.filter(F.col("source_table").isin(*SHEETS)))
        )
        cells = materialize(
            documents.select(
                F.col("source_table").alias("sheet"), field_map("fields").alias("cells")
            )
        )
        field_names = cells.select(
            "sheet", F.explode(F.map_keys("cells")).alias("name")
        ).distinct()
        field_names.write.parquet(f"{folder}/headers")
        headers = _read_headers(spark, folder)
        run_concurrently(
            spark,
            [
                partial(_write_sheet, cells, sheet, header, folder)
                for sheet, header in headers.items()
            ],
        )
    return folder


def current_export_path(spark: SparkSession, out_dir: str) -> str:
    """Return the folder of the latest published export."""
    return get_versioned_folder(spark, out_dir, "sheets").latest()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's CSV lines as rows of `sheet`, `is_header` and `cells`.

    Every part file starts with the header, but it is returned only once per sheet.
    """
    lines = spark.range(0).selectExpr(
        "'' AS sheet", "false AS is_header", "array('') AS cells"
    )
    for sheet, column_names in _read_headers(spark, folder).items():
        header = read_csv(
            spark, f"{folder}/{sheet}", column_names, skip_header=False
        ).first()
        records = read_csv(spark, f"{folder}/{sheet}", column_names)
        lines = lines.union(
            spark.range(1).select(F.lit(sheet), F.lit(True), F.lit(list(header)))
        )
        lines = lines.union(records.select(F.lit(sheet), F.lit(False), F.array("*")))
    return lines


def _read_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Read each sheet's sorted column names. They become a schema, so more than `MAX_COLUMNS` in total is an error."""
    header_rows = (
        spark.read.schema("sheet string, name string")
        .parquet(f"{folder}/headers")
        .take(MAX_COLUMNS + 1)
    )
    if len(header_rows) > MAX_COLUMNS:
        raise ValueError(
            f"the records have more than {MAX_COLUMNS} different field names"
        )
    headers: dict[str, list[str]] = {}
    for sheet, name in sorted(header_rows):
        headers.setdefault(sheet, []).append(name)
    return headers


def _write_sheet(cells: DataFrame, sheet: str, header: list[str], folder: str) -> None:
    line = F.transform(
        F.lit(header),
        lambda name: F.coalesce(F.try_element_at("cells", name), F.lit("")),
    )
    lines = cells.filter(F.col("sheet") == sheet).select(line.alias("line"))
    sheet_df = lines.selectExpr(
        *[f"line[{index}]" for index in range(len(header))]
    ).toDF(*header)
    csv_writer(sheet_df).save(f"{folder}/{sheet}")
