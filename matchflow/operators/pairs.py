"""Many-to-many joins that spread their output across tasks even when one key produces most of it."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import chunk_array
from matchflow.session import shuffle_partitions

TILE_SIDE = 500
MAX_TILED_KEYS = 10_000


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_cols: Sequence[str],
    right_salt_cols: Sequence[str],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Inner equi-join that splits each hot key into a grid of task-sized tiles.

    Adaptive query execution detects skew by input bytes, so it misses keys with small inputs but high
    join fan-out. Each left row is hashed to a grid row by `left_salt_cols`, and each right row to a grid
    column by `right_salt_cols`, so every pair is produced in exactly one tile. Grid sizes for the
    `MAX_TILED_KEYS` keys with the most pairs are broadcast; any other key produces at most
    1 / `MAX_TILED_KEYS` of the pairs and is joined as a single tile.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    key_hash = F.xxhash64(*keys).alias("_key")
    all_keys = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    hot_keys = (
        all_keys.groupBy("_key")
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
        .withColumn("pairs", F.col("lefts").cast("double") * F.col("rights"))
        .filter(F.col("pairs") > tile_side**2)
        .orderBy(F.desc("pairs"))
        .limit(MAX_TILED_KEYS)
        .select(
            "_key",
            F.least(F.ceil(F.col("lefts") / tile_side), F.lit(num_partitions)).alias(
                "_rows"
            ),
            F.least(F.ceil(F.col("rights") / tile_side), F.lit(num_partitions)).alias(
                "_columns"
            ),
        )
        .collect()
    )
    if not hot_keys:
        return left.join(right, list(keys))

    grid_sizes = left.sparkSession.createDataFrame(
        pa.Table.from_pylist([row.asDict() for row in hot_keys])
    )
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(
        df: DataFrame, salt_cols: Sequence[str], salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(F.broadcast(grid_sizes), "_key", "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(
                salted_axis, F.pmod(F.xxhash64(*salt_cols), F.col(f"{salted_axis}s"))
            )
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replicated_axis}s") - 1)),
            )
            .drop("_key", "_rows", "_columns")
            .repartition(num_partitions, *tile_keys)
        )

    joined = assign_tiles(left, left_salt_cols, "_row", "_column").join(
        assign_tiles(right, right_salt_cols, "_column", "_row"), tile_keys
    )
    return joined.drop("_row", "_column")


def split_into_tiles(
    df: DataFrame, first_col: str, second_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Split two array columns into chunks and return one row per pair of chunks, repartitioned across tasks."""
    return (
        df.withColumn(first_col, F.explode(chunk_array(F.col(first_col), tile_side)))
        .withColumn(second_col, F.explode(chunk_array(F.col(second_col), tile_side)))
        .repartition(shuffle_partitions(df.sparkSession))
    )


def explode_cross_product(
    df: DataFrame, first_col: str, second_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Explode two array columns into the cross product of their elements, splitting large rows across tasks."""
    tiles = split_into_tiles(df, first_col, second_col, tile_side)
    return tiles.withColumn(first_col, F.explode(first_col)).withColumn(
        second_col, F.explode(second_col)
    )
