"""Late fee rates for stored loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.tariff import daily_fee, standard_fee
from lendlake.plans.relations import with_reading_material
from lendlake.sources.database import Source, open_database


def late_fee_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's quoted daily late fee and the rate reports use, as of its loan date."""
    db = open_database(spark, source)
    loan_date = F.col("loan_date")
    return with_reading_material(db["book_loans"], db).select(
        "loan_id",
        "reading_material",
        daily_fee(loan_date, F.col("reading_material")).alias("fee_per_day"),
        standard_fee(loan_date).alias("report_fee_per_day"),
    )
