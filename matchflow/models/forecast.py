"""A week-ahead forecast of staffing requests per practice."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import match_keys
from matchflow.functions.times import utc_date
from matchflow.plans.demand import PRACTICE_AREAS
from matchflow.scratch import materialize

DAYS_PER_WEEK = 7
# Ridge penalty on the slope, so that a history too short to show a trend gives a flat forecast.
SLOPE_SHRINKAGE = 0.1


def practice_demand_forecast(
    needs: DataFrame, start_date: date, discount: float = 0.85
) -> DataFrame:
    """Return forecast and actual requests for the seven days from `start_date`, fitted on earlier requests.

    Each practice's weekly total is extrapolated from a linear trend over its full history, with weights
    that decay by a factor of `discount` per week of age. The total is split across days using a weekday
    profile shared by all practices, because day-of-week seasonality is driven by reminders, not practices.
    """
    daily_counts = materialize(
        needs.select(
            F.explode(match_keys(F.array(*PRACTICE_AREAS))).alias("practice_key"),
            F.datediff(utc_date("created_at"), F.lit(start_date)).alias("day"),
        )
        .groupBy("practice_key", "day")
        .agg(F.count("*").alias("requests"))
    )
    history = daily_counts.filter("day < 0")
    weekday_stats = (
        history.groupBy(F.pmod("day", F.lit(DAYS_PER_WEEK)))
        .agg(F.sum("requests"), F.min("day"))
        .collect()
    )
    weekday_counts = {weekday: requests for weekday, requests, _ in weekday_stats}
    weekday_shares = [
        (weekday_counts.get(day, 0) + 1)
        / (sum(weekday_counts.values()) + DAYS_PER_WEEK)
        for day in range(DAYS_PER_WEEK)
    ]
    history_days = -min((earliest for _, _, earliest in weekday_stats), default=-1)

    weight = _trend_weight(
        F.ceil(-F.col("day") / DAYS_PER_WEEK), history_days / DAYS_PER_WEEK, discount
    )
    return (
        history.groupBy("practice_key")
        .agg(
            F.greatest(F.sum(weight * F.col("requests")), F.lit(0.0)).alias("next_week")
        )
        .select("*", F.posexplode(F.lit(weekday_shares)).alias("day", "share"))
        .join(daily_counts, ["practice_key", "day"], "left")
        .select(
            "practice_key",
            F.date_add(F.lit(start_date), "day").alias("forecast_date"),
            F.zeroifnull("requests").alias("actual_requests"),
            (F.col("next_week") * F.col("share")).alias("forecast_requests"),
        )
    )


def _trend_weight(age: Column, history_weeks: float, discount: float) -> Column:
    """Return the contribution of a request from `age` weeks ago to next week's weighted least-squares forecast."""
    ages = np.arange(1, np.ceil(history_weeks) + 1)
    # The oldest week may be partial, so prorate its weight.
    weights = discount**ages * np.minimum(history_weeks - ages + 1, 1)
    mean_age = float(np.average(ages, weights=weights))
    sum_of_squares = float(weights @ (ages - mean_age) ** 2) + SLOPE_SHRINKAGE
    return F.pow(F.lit(discount), age) * (
        1 / float(weights.sum()) - mean_age * (age - mean_age) / sum_of_squares
    )
