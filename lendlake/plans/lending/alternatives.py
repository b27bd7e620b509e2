"""Evaluate pending requests under alternative lending policies without recording any loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.admission import (
    date_violation,
    grant_free_copies,
    grant_under_concurrent_limit,
    validate_requests,
)
from lendlake.operators.constraints import ACCEPTED, first_violation
from lendlake.operators.joins import with_match_flag
from lendlake.plans.relations import distinct_requests
from lendlake.policy import LOAN_LIMIT
from lendlake.sources.database import Source, open_database
from lendlake.sources.scratch import materialize


def admit_loans_three_at_a_time(
    spark: SparkSession, source: Source, *, limit: int = LOAN_LIMIT
) -> DataFrame:
    """Evaluate requests against a member's open loans on the loan date, excluding expired loans."""
    db = open_database(spark, source)
    requests = distinct_requests(db, "instance_id", "user_id", "loan_date", "due_date")
    validated = materialize(
        validate_requests(requests, db["book_instances"], db["users"])
    )
    granted = grant_under_concurrent_limit(
        _filter_valid(validated), db["book_loans"], limit
    )
    return _with_status(validated, granted, "over_limit").select(
        "request_id", "user_id", "status"
    )


def admit_loans_free_copy(spark: SparkSession, source: Source) -> DataFrame:
    """Grant a request only if its copy is free for the whole period, first come first served."""
    db = open_database(spark, source)
    requests = distinct_requests(db, "instance_id", "loan_date", "due_date")
    violation = first_violation(
        invalid=date_violation().isNotNull() | ~F.col("known_copy")
    )
    flagged = with_match_flag(
        requests, db["book_instances"], "instance_id", "known_copy"
    )
    validated = materialize(flagged.select(*requests.columns, violation.alias("fault")))
    granted = grant_free_copies(_filter_valid(validated), db["book_loans"])
    return _with_status(validated, granted, "copy_out").select(
        "request_id", "instance_id", "status"
    )


def _filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("fault").isNull())


def _with_status(
    validated: DataFrame, granted: DataFrame, rejection_reason: str
) -> DataFrame:
    decision = F.when(F.col("granted"), ACCEPTED).otherwise(rejection_reason)
    flagged = with_match_flag(validated, granted, "request_id", "granted")
    return flagged.withColumn("status", F.coalesce("fault", decision))
