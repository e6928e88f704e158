"""Top-k joins against ranked groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators.pairs import tiled_join

_FIRST_BAND_SIZE = 8


def join_top_k(queries: DataFrame, ranked: DataFrame, group_col: str) -> DataFrame:
    """Join each query row to the `ranked` rows in its group whose zero-based `rank` is below its `depth`.

    Joining on `group_col` alone would compare every row in the group. Ranks are also bucketed into bands by
    their square root, so a query row is replicated only a few times and compared with few rows beyond its depth.
    A group with many query rows is spread across tasks.
    """
    bands = F.sequence(
        F.lit(0), F.floor(F.sqrt((F.col("depth") - 1) / _FIRST_BAND_SIZE))
    )
    banded_queries = queries.filter("depth > 0").withColumn("_band", F.explode(bands))
    banded_ranked = ranked.withColumn(
        "_band", F.floor(F.sqrt(F.col("rank") / _FIRST_BAND_SIZE))
    )
    return (
        tiled_join(
            banded_queries,
            banded_ranked,
            [group_col, "_band"],
            queries.columns,
            ["rank"],
        )
        .filter("rank < depth")
        .drop("_band")
    )
