"""Prediction queries. Each model is trained on earlier records and applied to later ones."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from matchflow.models import classifiers, forecast, tag_suggestions
from matchflow.sources.tables import read_records, read_table, read_tables

# Default training cutoffs.
HIRING_CUTOFF = datetime(2021, 3, 29, tzinfo=timezone.utc)
NEEDS_CUTOFF = datetime(2021, 4, 12, tzinfo=timezone.utc)
FORECAST_START = date(2021, 4, 19)


def hire_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = HIRING_CUTOFF
) -> DataFrame:
    """Predict the probability that each recent candidate is hired, so that staff can prioritise them."""
    return classifiers.predict_hire_propensity(
        read_table(spark, data_dir, "candidates"), cutoff
    )


def unmet_need_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEEDS_CUTOFF
) -> DataFrame:
    """Predict the probability that each recent request stays unmet, so that staff can intervene early."""
    return classifiers.unmet_need_risk(
        *read_tables(spark, data_dir, "facilities", "needs"), cutoff
    )


def practice_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast a week of daily staffing requests per practice, alongside actuals, to guide recruiting."""
    return forecast.practice_demand_forecast(
        read_table(spark, data_dir, "needs"), first_day
    )


def suggest_candidate_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend, for each facility in need, five candidates not matched by rule whom staff are likely to tag."""
    return tag_suggestions.suggest_candidate_tags(read_records(spark, data_dir))
