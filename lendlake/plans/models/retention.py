"""Predict which members will borrow again."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.scratch import Scratch

_RECENT_DAYS = (30, 91, 182, 365, 730)


def predict_member_return(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2023, 7, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Return each past borrower's probability of borrowing in a period, and the actual outcome.

    Fits a logistic regression on recency, frequency and tenure features. It trains on the same
    period one year earlier to account for seasonality, falling back to the preceding period if
    the history is too short. Loans on or after ``first_day`` never leak into the predictions.
    """
    db = open_database(spark, source)
    period = last_day - first_day + timedelta(days=1)
    log_odds = F.lit(0.0)
    with Scratch(spark) as scratch:
        for offset in (max(timedelta(days=365), period), period):
            train_df = scratch.save(
                _build_labelled_features(db, first_day - offset, last_day - offset)
            )
            if not train_df.isEmpty():
                log_odds = _fit_log_odds(train_df)
                break
    probability = (1 / (1 + F.exp(-log_odds))).alias("return_probability")
    return _build_labelled_features(db, first_day, last_day).select(
        "user_id", "returned", probability
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression over ``features``."""
    labelled_df = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("returned").cast("int").alias("label"),
    )
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        labelled_df
    )
    weights = enumerate(model.coefficients.toArray().tolist())
    return sum(
        (F.col("features")[index] * weight for index, weight in weights),
        model.intercept,
    )


def _build_labelled_features(
    db: Database, first_day: date, last_day: date
) -> DataFrame:
    """Build ``features`` as of ``first_day`` and the ``returned`` label for each past borrower."""
    days_ago = F.when(
        F.col("loan_date") < first_day, F.datediff(F.lit(first_day), "loan_date")
    )
    feature_aggs = [
        F.min(days_ago),
        F.max(days_ago),
        F.count(days_ago),
        *(F.count_if(days_ago <= days) for days in _RECENT_DAYS),
    ]
    return (
        db["book_loans"]
        .filter(F.col("loan_date") <= last_day)
        .groupBy("user_id")
        .agg(
            F.count(days_ago).alias("earlier_loans"),
            F.array(F.min(days_ago) / 365, *map(F.log1p, feature_aggs)).alias(
                "features"
            ),
            F.bool_or(F.col("loan_date") >= first_day).alias("returned"),
        )
        .filter(F.col("earlier_loans") > 0)
        .join(db["users"], "user_id")
        .select("user_id", "features", "returned")
    )
