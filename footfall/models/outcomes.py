"""Purchase propensity and churn prediction for the week after a cutoff.

Training examples are snapshots of each user's full history, one for each of the `training_weeks`
before the cutoff, labelled with the outcome in the following week. A logistic regression fitted on
these snapshots scores each user's snapshot at the cutoff.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import DAY, WEEK, to_micros, micros_between
from footfall.operators.bounds import get_time_span
from footfall.schemas import ADD_TO_CART, CHECKOUT
from footfall.sources.scratch import materialize

TRAINING_WEEKS = 2
MIN_EXAMPLES_PER_OUTCOME = 10
REGULARISATION = 0.01


def get_holdout_cutoff(events: DataFrame) -> datetime:
    """Return the cutoff that holds out the last week of processed events for testing."""
    return get_time_span(events, "processed_at").newest - WEEK


def _build_user_snapshots(
    events: DataFrame, cutoff: datetime, training_weeks: int
) -> DataFrame:
    """Aggregate user history as of `weeks_back` weeks before the cutoff, with next-week labels."""
    age = micros_between("processed_at", F.lit(cutoff))
    daily = events.groupBy(
        "user_id", F.floor(age / to_micros(DAY)).alias("days_back")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == ADD_TO_CART).alias("carts"),
        F.count_if(F.col("event_type") == CHECKOUT).alias("checkouts"),
        F.max(F.col("is_premium").cast("int")).alias("premium"),
        F.min(age).alias("age"),
    )
    days_ago = F.col("days_back") - 7 * F.col("weeks_back")

    def mask_future(value: Column) -> Column:
        return F.when(days_ago >= 0, value)

    in_label_week = days_ago.between(-7, -1)
    return (
        daily.withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(training_weeks)))
        )
        .groupBy("user_id", "weeks_back")
        .agg(
            *[
                F.sum(mask_future(F.col(name))).alias(name)
                for name in ("events", "carts", "checkouts")
            ],
            F.count(mask_future(days_ago)).alias("active_days"),
            F.sum(mask_future(F.exp(-days_ago / 7))).alias("recent_days"),
            F.max(mask_future(days_ago)).alias("known_days"),
            F.max(mask_future(F.col("premium"))).alias("premium"),
            F.min(
                mask_future(F.col("age") - F.col("weeks_back") * to_micros(WEEK))
            ).alias("idle_micros"),
            F.bool_or(in_label_week & (F.col("checkouts") > 0)).alias("bought"),
            (~F.bool_or(in_label_week)).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )


def _feature_columns() -> list[Column]:
    count_cols = (
        "events",
        "carts",
        "checkouts",
        "active_days",
        "recent_days",
        "known_days",
    )
    return [
        *[F.log1p(name) for name in count_cols],
        F.log1p(F.col("idle_micros") / to_micros(DAY)),
        F.coalesce(F.col("premium").cast("double"), F.lit(0.0)),
    ]


def _fit_outcome_probability(examples: DataFrame, label_col: str) -> Column:
    """Fit a model and return the probability of `label_col`, or a constant if a class is too small."""
    total, positives = examples.agg(F.count("*"), F.count_if(label_col)).first()
    if min(positives, total - positives) < MIN_EXAMPLES_PER_OUTCOME:
        return F.lit((positives + 1) / (total + 2))
    training_df = examples.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    # With so few features, iteratively reweighted least squares converges in a few passes.
    model = GeneralizedLinearRegression(family="binomial", regParam=REGULARISATION).fit(
        training_df
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _predict_outcome(
    events: DataFrame, cutoff: datetime, label_col: str, training_weeks: int
) -> DataFrame:
    snapshots = materialize(_build_user_snapshots(events, cutoff, training_weeks))
    probability = _fit_outcome_probability(
        snapshots.filter(F.col("weeks_back") > 0), label_col
    )
    return snapshots.filter(F.col("weeks_back") == 0).withColumn("chance", probability)


def purchase_propensity(
    events: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return each user's checkout `score` and actual `bought` label for the week after `cutoff`."""
    past_checkouts = F.col("checkouts").alias("past_checkouts")
    return _predict_outcome(events, cutoff, "bought", training_weeks).select(
        "user_id", past_checkouts, "bought", F.col("chance").alias("score")
    )


def churn_risk(
    events: DataFrame, cutoff: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return each user's inactivity `risk` and actual `churned` label for the week after `cutoff`."""
    idle_seconds = F.expr("idle_micros div 1000000").alias("idle_seconds")
    return _predict_outcome(events, cutoff, "churned", training_weeks).select(
        "user_id", idle_seconds, "churned", F.col("chance").alias("risk")
    )
