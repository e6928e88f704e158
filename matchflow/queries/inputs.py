"""Read the demand and supply inputs shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.plans.demand import materialize_open_demand
from matchflow.plans.supply import candidate_supply
from matchflow.sources.tables import read_table, read_tables


def read_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all candidates, with the derived columns used for matching."""
    return candidate_supply(read_table(spark, data_dir, "candidates"))


def read_market(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return `(demand, supply)`: facilities with open needs and all candidates."""
    return materialize_open_demand(
        *read_tables(spark, data_dir, "facilities", "needs")
    ), read_supply(spark, data_dir)


def read_market_and_tags(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return `(demand, supply, tags)`: facilities with open needs, all candidates and candidate tags."""
    return *read_market(spark, data_dir), read_table(spark, data_dir, "candidate_tags")
