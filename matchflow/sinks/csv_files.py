"""CSV readers and writers that round-trip text losslessly."""

from __future__ import annotations

import csv
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "escape": '"',
    # With the default value, the reader silently drops NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINES_PER_BATCH = 1000
_BYTES_PER_PARSE = 4 * 2**20


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer with a header. All fields are quoted so that a row of empty fields is not a blank line."""
    return df.write.format("csv").options(header=True, quoteAll=True, **_CSV_OPTIONS)


def csv_line(columns: Sequence[str]) -> Column:
    """Serialize the given string columns to the same bytes that `csv_writer` writes for a row."""
    escaped_cols = [
        F.replace(F.coalesce(name, F.lit("")), F.lit('"'), F.lit('""'))
        for name in columns
    ]
    return F.make_valid_utf8(
        F.concat(F.lit('"'), F.concat_ws('","', *escaped_cols), F.lit('"\n'))
    ).cast("binary")


def read_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], skip_header: bool = True
) -> DataFrame:
    """Read `csv_writer` output as string columns. Empty fields are '' rather than null."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    options = {"header": skip_header, "multiLine": True, "maxColumns": len(columns) + 1}
    return (
        spark.read.schema(schema)
        .options(**options, **_CSV_OPTIONS)
        .csv(folder)
        .fillna("")
    )


def read_mounted_csv(paths_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read the CSV file at each mounted `path`, returning the input columns, a zero-based `row_no` and `columns`.

    As with `read_csv`, empty or missing fields are ''. Small files are parsed in bulk.
    Large files, and any that don't match the `csv_writer` format, are parsed line by line.
    """
    added_fields = [("row_no", LongType()), *[(name, StringType()) for name in columns]]
    schema = StructType(
        [*paths_df.schema, *[StructField(*field) for field in added_fields]]
    )
    return paths_df.mapInArrow(_make_line_reader(schema.names, columns), schema)


def count_mounted_csv_lines(paths_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `lines` column with each file's `read_mounted_csv` row count. File contents never leave the task."""
    read_batches = _make_line_reader(["place", "path", "row_no", *columns], columns)

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for line_batch in read_batches(
                [
                    pa.record_batch(
                        {"place": np.arange(len(batch)), "path": batch["path"]}
                    )
                ]
            ):
                np.add.at(counts, line_batch.column(0).to_numpy(), 1)
            yield batch.append_column("lines", pa.array(counts))

    return paths_df.mapInArrow(
        count_lines, StructType([*paths_df.schema, StructField("lines", LongType())])
    )


def _make_line_reader(
    output_columns: list[str], columns: Sequence[str]
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Return a function that maps batches of file paths to batches of parsed rows with the given `output_columns`."""

    def iter_rows(file_index: int, path: str) -> Iterator[tuple]:
        with open(path, newline="", encoding="utf-8") as file:
            for row_no, fields in enumerate(csv.reader(file)):
                if len(fields) > len(columns):
                    raise ValueError(f"{path} has more than {len(columns)} columns")
                yield file_index, row_no, *fields, *[""] * (len(columns) - len(fields))

    def parse_line_by_line(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        rows = (
            row
            for file_index, path in enumerate(files["path"].to_pylist())
            for row in iter_rows(file_index, path)
        )
        while chunk := list(islice(rows, _LINES_PER_BATCH)):
            file_indices, *values = map(pa.array, zip(*chunk))
            yield pa.record_batch(
                [*files.take(file_indices).columns, *values], output_columns
            )

    def try_parse_bulk(files: pa.RecordBatch) -> list[pa.RecordBatch] | None:
        contents = [Path(path).read_bytes() for path in files["path"].to_pylist()]
        buffer = b"".join(contents)
        file_ends = np.cumsum(list(map(len, contents)))
        byte_values = np.frombuffer(buffer, np.uint8)
        newline_offsets = np.flatnonzero(byte_values == ord("\n"))
        quote_offsets = np.flatnonzero(byte_values == ord('"'))
        # A newline preceded by an odd number of quotes is inside a quoted field.
        row_ends = newline_offsets[
            np.searchsorted(quote_offsets, newline_offsets) % 2 == 0
        ]
        if (
            not np.isin(file_ends - 1, row_ends).all()
            or (byte_values[np.append(0, row_ends[:-1] + 1)] != ord('"')).any()
        ):
            return None
        try:
            table = arrow_csv.read_csv(
                pa.BufferReader(buffer),
                arrow_csv.ReadOptions(
                    column_names=columns, use_threads=False, block_size=len(buffer) + 1
                ),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(
                    column_types=dict.fromkeys(columns, pa.string())
                ),
            )
        except pa.ArrowInvalid:
            return None
        if len(table) != len(row_ends):
            return None
        file_indices = np.searchsorted(file_ends, row_ends, side="right")
        row_no = np.arange(len(file_indices)) - np.searchsorted(
            file_indices, file_indices
        )
        return pa.table(
            [*files.take(file_indices).columns, pa.array(row_no), *table.columns],
            output_columns,
        ).to_batches()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_sizes = np.array(
                list(map(os.path.getsize, batch["path"].to_pylist())), np.int64
            )
            yield from parse_line_by_line(batch.filter(file_sizes > _BYTES_PER_PARSE))
            small_file_indices = np.flatnonzero(file_sizes <= _BYTES_PER_PARSE)
            chunk_ids = np.cumsum(file_sizes[small_file_indices]) // _BYTES_PER_PARSE
            for chunk_id in np.unique(chunk_ids):
                files = batch.take(small_file_indices[chunk_ids == chunk_id])
                yield from try_parse_bulk(files) or parse_line_by_line(files)

    return read_batches
