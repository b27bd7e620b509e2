"""Forecast daily loans as the product of level, growth, weekday and seasonal factors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import explode_date_range
from lendlake.plans.relations import with_library
from lendlake.sources.database import Source, open_database
from lendlake.sources.scratch import materialize

# Use a 52-week year so every weekday occurs equally often.
_YEAR_DAYS = 364
_SEASON_DAYS = 14


def forecast_library_loans(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2023, 10, 1),
    last_day: date = date(2023, 12, 31),
    prior_loans: float = 500.0,
) -> DataFrame:
    """Return daily forecast and actual loans per library, trained on data before ``first_day``.

    A library's history covers every day since its first loan. Its level is the deseasonalized mean
    over the last year of that history. Growth is chain-wide and year over year, on comparable days.
    ``prior_loans`` sets the shrinkage strength: at that many loans, a library's seasonality has the
    same weight as the chain's, and observed growth has the same weight as zero growth.
    """
    db = open_database(spark, source)
    libraries_df = db["libraries"].select("library_id")
    day_offset = F.datediff("calendar_date", F.lit(first_day))
    bucket_columns = {
        "weekday": F.pmod(day_offset, F.lit(7)),
        "season": F.floor(F.pmod(day_offset, F.lit(_YEAR_DAYS)) / _SEASON_DAYS),
    }
    daily_df = materialize(
        with_library(db["book_loans"].filter(F.col("loan_date") <= last_day), db)
        .groupBy("library_id", F.col("loan_date").alias("calendar_date"))
        .agg(F.count("*").alias("loans"))
    )
    history_df = materialize(
        _build_daily_history(daily_df, first_day).withColumns(bucket_columns)
    )
    weekday_factors_df = _estimate_seasonal_factors(
        history_df, libraries_df, "weekday", 7, prior_loans
    )
    season_factors_df = _estimate_seasonal_factors(
        history_df, libraries_df, "season", _YEAR_DAYS // _SEASON_DAYS, prior_loans
    )
    seasonality = F.col("weekday_factor") * F.col("season_factor")
    levels_df = (
        history_df.filter(F.col("days_ago") <= _YEAR_DAYS)
        .join(weekday_factors_df, ["library_id", "weekday"])
        .join(season_factors_df, ["library_id", "season"])
        .groupBy("library_id")
        .agg((F.sum("loans") / F.sum(seasonality)).alias("level"))
    )
    forecast = (
        F.zeroifnull("level")
        * _estimate_yoy_growth(history_df, prior_loans)
        * seasonality
    )
    return (
        libraries_df.withColumn(
            "calendar_date", explode_date_range(first_day, last_day)
        )
        .withColumns(bucket_columns)
        .join(levels_df, "library_id", "left")
        .join(weekday_factors_df, ["library_id", "weekday"])
        .join(season_factors_df, ["library_id", "season"])
        .join(daily_df, ["library_id", "calendar_date"], "left")
        .select(
            "library_id",
            "calendar_date",
            F.zeroifnull("loans").alias("actual_loans"),
            forecast.alias("forecast_loans"),
        )
    )


def _build_daily_history(daily_df: DataFrame, first_day: date) -> DataFrame:
    """Return zero-filled daily ``loans`` since each library's first loan, with a per-year ``mean``."""
    days_ago = F.datediff(F.lit(first_day), "calendar_date")
    ages_df = (
        daily_df.filter(days_ago > 0)
        .groupBy("library_id")
        .agg(F.max(days_ago).alias("age"))
    )
    year_window = Window.partitionBy(
        "library_id", F.ceil(F.col("days_ago") / _YEAR_DAYS)
    )
    return (
        ages_df.withColumn("days_ago", F.explode(F.sequence(F.lit(1), "age")))
        .withColumn("calendar_date", F.date_sub(F.lit(first_day), "days_ago"))
        .join(daily_df, ["library_id", "calendar_date"], "left")
        .fillna({"loans": 0})
        .withColumn("mean", F.avg("loans").over(year_window))
    )


def _estimate_yoy_growth(history_df: DataFrame, prior_loans: float) -> float:
    """Return the smoothed year-over-year loan ratio for libraries and days seen in both years."""
    days_ago = F.col("days_ago")
    in_latest_year = days_ago <= F.least(F.lit(_YEAR_DAYS), F.col("age") - _YEAR_DAYS)
    in_previous_year = days_ago.between(_YEAR_DAYS + 1, 2 * _YEAR_DAYS)
    latest_total, previous_total = (
        F.zeroifnull(F.sum(F.when(in_year, F.col("loans"))))
        for in_year in (in_latest_year, in_previous_year)
    )
    return history_df.agg(
        (latest_total + prior_loans) / (previous_total + prior_loans)
    ).first()[0]


def _estimate_seasonal_factors(
    history_df: DataFrame,
    libraries_df: DataFrame,
    bucket_column: str,
    num_buckets: int,
    prior_loans: float,
) -> DataFrame:
    """Return the smoothed actual-to-expected loan ratio per library and bucket, or 1 if unknown."""
    counts_df = history_df.groupBy("library_id", bucket_column).agg(
        F.sum("loans").alias("loans"), F.sum("mean").alias("expected")
    )
    grid_df = (
        libraries_df.withColumn(
            bucket_column, F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
        .join(counts_df, ["library_id", bucket_column], "left")
        .fillna({"loans": 0, "expected": 0})
    )
    bucket_window = Window.partitionBy(bucket_column)
    global_factor = (F.sum("loans").over(bucket_window) + 1) / (
        F.sum("expected").over(bucket_window) + 1
    )
    factor = (F.col("loans") + prior_loans * global_factor) / (
        F.col("expected") + prior_loans
    )
    return grid_df.select(
        "library_id", bucket_column, factor.alias(f"{bucket_column}_factor")
    )
