"""Helpers for passing a caller's columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def stash_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Rename all columns to positional names and add copies of `required_columns` under their own names."""
    names = [name.lower() for name in docs.columns]
    if missing := [name for name in required_columns if name not in names]:
        raise ValueError(f"the input has no column {', '.join(missing)}")
    copies = [
        F.col(_stashed_column_name(names.index(name))).alias(name)
        for name in required_columns
    ]
    return docs.toDF(*map(_stashed_column_name, range(len(names)))).select("*", *copies)


def restore_columns(
    stashed: DataFrame, docs: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo `stash_columns(docs)`. Each of `result_columns` replaces the column of the same name or is appended."""
    names = [name.lower() for name in docs.columns]
    restored = [
        F.col(name if name in result_columns else _stashed_column_name(i)).alias(
            docs.columns[i]
        )
        for i, name in enumerate(names)
    ]
    return stashed.select(
        *restored, *[name for name in result_columns if name not in names]
    )


def restore_columns_with_text(
    stashed: DataFrame, docs: DataFrame, edited_column: str
) -> DataFrame:
    """Undo `stash_columns(docs)` with `edited_column` as the text, updating any numeric `n_chars` where the text changed."""
    names = [name.lower() for name in docs.columns]
    updates = {"text": F.col(edited_column)}
    if "n_chars" in names and isinstance(
        n_chars_type := docs.schema[names.index("n_chars")].dataType, NumericType
    ):
        new_length = F.when(
            F.col(edited_column) != F.col("text"),
            F.length(edited_column).try_cast(n_chars_type),
        )
        updates["n_chars"] = F.coalesce(
            new_length, F.col(_stashed_column_name(names.index("n_chars")))
        )
    return restore_columns(stashed.withColumns(updates), docs, *updates)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a single character is several times faster than on a regex."""
    for whitespace_char in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def document_key() -> Column:
    """Return a non-null key for joining results back to documents. It distinguishes different texts with the same id."""
    # Match the exact type the key has when read back from Parquet, so joins need no cast and no second shuffle.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(KEY_TYPE)


def _stashed_column_name(place: int) -> str:
    return f"_column_{place}"
