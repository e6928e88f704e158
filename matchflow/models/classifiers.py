"""Logistic regression models that train on rows before a cutoff time and score rows at or after it."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.lists import match_keys, members
from matchflow.operators.lookup import lookup
from matchflow.plans.demand import PRACTICE_AREAS, is_unmet
from matchflow.scratch import materialize, scratch_folder, scratch_scope

# Sign-up fields used as hiring model features. Personal identity and home location are deliberately excluded.
HIRING_CATEGORICAL_COLUMNS = (
    "license_status",
    "practice_recency",
    "ft_v_pt",
    "out_of_state_license",
    "covid_comfort",
    "critical_care_comfort",
    "retirement_home_availability",
    "telehealth_availability",
    "mrc_member",
    "need_housing",
)
HIRING_ARRAY_COLUMNS = (
    "high_priority_health_care_practice",
    "certifications",
    "workday_availability",
)

NUM_HASHED_FEATURES = 2**15
# L2 penalty equivalent to a Gaussian prior with a standard deviation of 0.5 log-odds: 1 / 0.5 ** 2.
SHRINKAGE = 4.0


def predict_hire_propensity(candidates: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the hire probability and actual outcome of each candidate who signed up at or after `cutoff`."""
    features = {name: F.array(name) for name in HIRING_CATEGORICAL_COLUMNS} | {
        name: F.col(name) for name in HIRING_ARRAY_COLUMNS
    }
    examples = candidates.select(
        F.col("id").alias("candidate_id"),
        F.isnotnull("hired").alias("was_hired"),
        _build_feature_tokens(
            {name: match_keys(values) for name, values in features.items()}
        ).alias("traits"),
        (F.col("created_at") < cutoff).alias("is_training"),
    )
    return _select_predictions(
        _fit_and_add_log_odds(examples, "was_hired"), "candidate_id", "was_hired"
    )


def unmet_need_risk(
    facilities: DataFrame, needs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the probability that each request created at or after `cutoff` stays unmet, and its actual outcome.

    The model uses the requested practices, plus the types and historical outcomes of all the request's facilities.
    """
    facility_types = facilities.select(
        F.col("id").alias("facility_id"), match_keys("facility_type").alias("kinds")
    )
    features = {
        "first_practice": match_keys(F.array(PRACTICE_AREAS[0])),
        "further_practice": match_keys(F.array(*PRACTICE_AREAS[1:])),
        "practices": F.array(
            F.size(F.array_compact(F.array(*PRACTICE_AREAS))).cast("string")
        ),
        "kind": members("kinds"),
        "kinds": F.array(F.concat_ws("+", F.sort_array("kinds"))),
    }
    need_facilities = materialize(
        needs.select(
            F.col("id").alias("need_id"),
            F.explode(members("facility")).alias("facility_id"),
        )
    )
    distinct_types = F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds")
    types_by_need = (
        lookup(need_facilities, facility_types, ["facility_id"])
        .dropna()
        .groupBy("need_id")
        .agg(distinct_types)
    )
    examples = (
        needs.withColumnRenamed("id", "need_id")
        .join(types_by_need, "need_id", "left")
        .select(
            "need_id",
            is_unmet().alias("unmet"),
            _build_feature_tokens(features).alias("traits"),
            (F.col("created_at") < cutoff).alias("is_training"),
        )
    )
    return _select_predictions(
        _add_facility_effects(
            _fit_and_add_log_odds(examples, "unmet"), need_facilities
        ),
        "need_id",
        "unmet",
    )


def _fit_and_add_log_odds(examples: DataFrame, label_col: str) -> DataFrame:
    """Train on the `is_training` rows to predict `label_col` from `traits`, and add `log_odds` to every row.

    Features are hashed, so the model has a fixed size and unseen features get zero weight.
    """
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    hashed = hasher.transform(materialize(examples))
    training = hashed.filter("is_training").select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    num_rows, num_positives = training.select(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return hashed.withColumn(
            "log_odds",
            F.lit(math.log((num_positives + 1) / (num_rows - num_positives + 1))),
        )
    estimator = LogisticRegression(
        regParam=SHRINKAGE / num_rows, standardization=False, maxIter=50, tol=1e-4
    )
    model = _drop_training_summary(estimator.fit(training), examples.sparkSession)
    return model.transform(hashed).withColumn(
        "log_odds", vector_to_array(F.col("rawPrediction"))[1]
    )


@scratch_scope()
def _drop_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which is not serializable once any job has used an `Observation`.
    """
    path = f"{scratch_folder(spark)}/model"
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def _add_facility_effects(scored: DataFrame, need_facilities: DataFrame) -> DataFrame:
    """Adjust each request's `log_odds` by the mean effect of its facilities, ignoring those without training data.

    A facility's effect is one regularized Newton step towards the actual outcomes of its training requests.
    """
    predicted = _probability()
    effect = F.sum(F.col("unmet").cast("double") - predicted) / (
        F.sum(predicted * (1 - predicted)) + SHRINKAGE
    )
    training = scored.filter("is_training").join(need_facilities, "need_id")
    facility_effects = materialize(
        training.groupBy("facility_id").agg(effect.alias("shift"))
    )
    need_effects = (
        lookup(need_facilities, facility_effects, ["facility_id"])
        .groupBy("need_id")
        .agg(F.avg("shift").alias("shift"))
    )
    return scored.join(need_effects, "need_id", "left").withColumn(
        "log_odds", F.col("log_odds") + F.zeroifnull("shift")
    )


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))


def _select_predictions(scored: DataFrame, *columns: str) -> DataFrame:
    # Round for reproducible scores: the last digits depend on task completion order.
    return scored.filter("NOT is_training").select(
        *columns, F.round(_probability(), 6).alias("probability")
    )


def _build_feature_tokens(features: Mapping[str, Column]) -> Column:
    """Build an array with one 'name=value' token per element of each feature array."""

    def prefix_with_name(name: str) -> Column:
        return F.transform(
            features[name], lambda value: F.concat(F.lit(f"{name}="), value)
        )

    return F.concat(*map(prefix_with_name, features))
