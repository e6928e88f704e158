"""Helpers for writing small test tables and comparing query results."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchflow.queries import definitions
from matchflow.sources.tables import SCHEMAS, table_path


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def write_tables(folder, **rows_by_table):
    """Write all source tables to Parquet from lists of dicts. Omitted tables are empty and omitted columns are null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def read_tables(folder):
    return {
        name: pq.read_table(table_path(folder, name)).to_pylist() for name in SCHEMAS
    }


def run_sql_definition(name, folder):
    """Run the named SQL definition in DuckDB against the tables in a folder and return its rows."""
    return run_duckdb_query(definitions.statement(name), folder)


def run_duckdb_query(statement, folder):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(folder, table)).create_view(table)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def pairs_in(folder, name="match_pairs"):
    return {
        (row["facility_id"], row["candidate_id"])
        for row in run_sql_definition(name, folder)
    }


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_by_key(result, key, value=None):
    return {row[key]: row[value] if value else row for row in collect_rows(result)}


def assert_same_rows(actual, expected):
    """Assert that rows, duplicate counts and column order match, ignoring row order."""
    actual, expected = _count_rows(actual), _count_rows(expected)
    unexpected, missing = (
        sorted(map(str, map(dict, rows)))
        for rows in (actual - expected, expected - actual)
    )
    if unexpected or missing:
        report = [
            f"{len(unexpected)} unexpected:",
            *unexpected[:3],
            f"{len(missing)} missing:",
            *missing[:3],
        ]
        raise AssertionError("\n".join(report))


def _count_rows(result):
    return Counter(
        tuple((name, _to_hashable(value)) for name, value in row.items())
        for row in collect_rows(result)
    )


def _to_hashable(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return f"{value:.10g}"
    return tuple(value) if isinstance(value, list) else value
