"""Build the rows, column widths and manifest entry of each facility's candidate report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchflow.functions.text import strip
from matchflow.functions.times import FILE_DATE_FORMAT, FOLDER_DATE_FORMAT
from matchflow.layouts import DEFAULT_LAYOUT, Layout
from matchflow.operators.lookup import salted_join
from matchflow.operators.sieve import split_by_key_bitmap
from matchflow.options import RunOptions
from matchflow.plans.matching import PAIR_KEY, summarize_rule_matches, tag_matches
from matchflow.sources.tables import TIMESTAMP

_SENT_COLUMN = "previously_sent"


def cell_column_names(layout: Layout) -> list[str]:
    """Return the report's cell column names, numbered by position because fields and labels may repeat."""
    if not layout:
        raise ValueError("a layout needs at least one column")
    return [f"cell_{position}" for position in range(1, len(layout) + 1)]


def _cell_expr(field: str, schema: StructType) -> str:
    if field not in schema.names:
        return "''"
    expr = "`{}`".format(field.replace("`", "``"))
    if isinstance(schema[field].dataType, ArrayType):
        expr = f"array_join({expr}, ', ')"
    elif schema[field].dataType == TIMESTAMP:
        expr = f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01')"
    return f"coalesce(string({expr}), '')"


def prefilter_matched_candidates(
    matches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Prefilter candidates to those in `matches` to avoid shuffling unneeded wide rows. May keep false positives."""
    return split_by_key_bitmap(
        candidates, matches.selectExpr("candidate_id AS id"), "id"
    ).suspects


def report_rows(matches: DataFrame, candidates: DataFrame, layout: Layout) -> DataFrame:
    """Add the `cell_column_names` string columns to `matches`, which must have `previously_sent`. Times are in UTC."""
    fields = dict(zip(cell_column_names(layout), (field for field, _ in layout)))
    field_exprs = [
        f"{_cell_expr(field, candidates.schema)} AS {name}"
        for name, field in fields.items()
        if field != _SENT_COLUMN
    ]
    cells = [
        f"{_SENT_COLUMN} AS {name}" if field == _SENT_COLUMN else name
        for name, field in fields.items()
    ]
    formatted = candidates.selectExpr("id AS candidate_id", *field_exprs)
    return salted_join(
        matches, formatted, "candidate_id", spread_by="facility_id"
    ).selectExpr(*PAIR_KEY, _SENT_COLUMN, *cells)


def compute_column_widths(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute each report's column widths for the default layout as the maximum of the label and cell lengths."""
    fields = [field for field, _ in DEFAULT_LAYOUT if field != _SENT_COLUMN]
    lengths = supply.selectExpr(
        "*",
        *[
            f"length({_cell_expr(name, supply.schema)}) AS length_{name}"
            for name in fields
        ],
    )
    max_lengths = [F.expr(f"max(length_{name}) AS length_{name}") for name in fields]
    stack_args = ", ".join(
        f"{position}, '{name}', greatest({len(label)}, length_{name})"
        for position, (name, label) in enumerate(DEFAULT_LAYOUT, start=1)
    )
    return (
        summarize_rule_matches(demand, lengths, max_lengths)
        .unionByName(tag_matches(demand, lengths, tags), allowMissingColumns=True)
        .groupBy("facility_id")
        .agg(*max_lengths, F.lit(len("Yes")).alias("length_previously_sent"))
        .selectExpr(
            "facility_id",
            f"stack({len(DEFAULT_LAYOUT)}, {stack_args}) AS (column_no, column_name, width)",
        )
    )


def file_name(options: RunOptions) -> Column:
    """Return the download file name of a facility's report."""
    safe_name = F.translate(strip("facility_name"), "/\\", "__")
    return F.concat(
        safe_name, F.lit(" - "), options.date_text(FILE_DATE_FORMAT), F.lit(".csv")
    )


def object_key(options: RunOptions) -> Column:
    """Return the date-partitioned object storage key of a facility's report."""
    prefix_parts = [
        F.lit(options.key_prefix),
        F.lit("candidates"),
        options.date_text(FOLDER_DATE_FORMAT),
        "facility_id",
    ]
    return F.concat_ws("/", *prefix_parts, file_name(options))


def download_url(options: RunOptions) -> Column:
    """Return the report's URL under `download_base`. It includes the run id because a day may have several runs."""
    path = F.url_encode(object_key(options))
    for form_encoded, path_encoded in {
        "+": "%20",
        "*": "%2A",
        "%7E": "~",
        "%2F": "/",
    }.items():
        path = F.replace(path, F.lit(form_encoded), F.lit(path_encoded))
    return F.concat(
        F.lit(f"{options.download_base.rstrip('/')}/"),
        path,
        F.lit(f"?run={options.run_id}"),
    )


def build_manifest(plan: DataFrame, options: RunOptions) -> DataFrame:
    """Build the manifest of mailed reports, with each report's file name, object key, download URL and expiry."""
    return plan.filter("action = 'candidate_list'").select(
        "facility_id",
        file_name(options).alias("file_name"),
        object_key(options).alias("object_key"),
        F.lit("text/csv").alias("content_type"),
        F.col("match_count").alias("row_count"),
        F.lit(options.links_expire_at).alias("expires_at"),
        download_url(options).alias("download_url"),
    )
