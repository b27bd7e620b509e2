"""Loan admission rules with sequential semantics, evaluated for a whole batch of requests.

Each rule first prunes, in parallel, the requests that can never be granted. The remaining rows per
member or copy are bounded by the limit and the date range, not by the number of requests.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import is_due_before_loan_date
from lendlake.operators.constraints import first_violation, flag_unknown_references
from lendlake.operators.joins import skew_join
from lendlake.operators.ranking import top_per_group


def date_violation() -> Column:
    """Return ``bad_dates`` or ``missing_value`` for an invalid loan period, otherwise null."""
    missing = F.col("loan_date").isNull() | F.col("due_date").isNull()
    return first_violation(bad_dates=is_due_before_loan_date(), missing_value=missing)


def validate_requests(
    requests: DataFrame, copies: DataFrame, users: DataFrame
) -> DataFrame:
    """Add ``fault``: the request's first date or foreign key violation, or null if it is valid."""
    flagged = flag_unknown_references(
        requests, {"instance_id": copies, "user_id": users}
    )
    fk_violation = first_violation(unknown_reference=F.col("unknown_reference"))
    return flagged.select(
        *requests.columns, F.coalesce(date_violation(), fk_violation).alias("fault")
    )


def with_loans_before(
    requests: DataFrame,
    loan_counts: DataFrame | None,
    limit: int,
    arrival: str = "request_id",
    eligible: Column | None = None,
) -> DataFrame:
    """Add ``loans_before``: the member's loan count at the time each request is processed.

    A request is granted if that count is under the limit; loans never expire. ``loan_counts`` has
    ``loans_held`` per ``user_id``. Only ``eligible`` requests count toward the limit, and a null
    ``user_id`` gets a count of 0. Since the count never decreases, only a member's first ``limit``
    requests matter, and they are selected before the shuffle.
    """
    candidates = requests.filter(F.col("user_id").isNotNull())
    if eligible is not None:
        candidates = candidates.filter(eligible)
    members = (
        top_per_group(candidates, ["user_id"], [arrival], limit)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(arrival)).alias("first_requests"))
    )
    loans_held = F.lit(0)
    if loan_counts is not None:
        members = members.join(
            loan_counts.select("user_id", "loans_held"), "user_id", "left"
        )
        loans_held = F.zeroifnull("loans_held")

    # Null for all later requests; ``least`` skips nulls, so those fall back to the limit.
    requests_ahead = (
        F.nullifzero(F.array_position("first_requests", F.col(arrival))) - 1
    )
    running_count = F.greatest(
        loans_held, F.least(loans_held + requests_ahead, F.lit(limit))
    )
    loans_before = (
        F.when(F.col("user_id").isNull(), 0)
        .otherwise(running_count)
        .alias("loans_before")
    )
    return skew_join(requests, members, "user_id", "left").select(
        *requests.columns, loans_before
    )


def is_within_limit(limit: int) -> Column:
    """Check that a request is within the loan limit, given the output of ``with_loans_before``."""
    return F.col("user_id").isNull() | (F.col("loans_before") < limit)


def apply_loan_limit(
    validated: DataFrame,
    loan_counts: DataFrame | None,
    limit: int,
    arrival: str = "request_id",
) -> DataFrame:
    """Set ``fault`` to ``over_limit`` on otherwise valid requests that exceed the loan limit."""
    counted = with_loans_before(
        validated, loan_counts, limit, arrival, F.col("fault").isNull()
    )
    violation = F.coalesce("fault", first_violation(over_limit=~is_within_limit(limit)))
    return counted.withColumn("fault", violation).drop("loans_before")


def grant_under_concurrent_limit(
    valid_requests: DataFrame, stored_loans: DataFrame, limit: int
) -> DataFrame:
    """Return each ``request_id`` whose member has fewer than ``limit`` active loans on that day.

    Requests are processed by ``loan_date``, then id, and granted ones count as loans. Per member
    and day, only the first ``limit`` requests can be granted and only the ``limit`` stored loans
    with the latest due dates can affect the result. All other rows are pruned before the fold.
    """
    entries = _with_stored_loans(valid_requests, stored_loans, "user_id")
    candidates = top_per_group(
        entries.withColumn("is_stored", F.col("request_id").isNull()),
        ["user_id", "loan_date", "is_stored"],
        ["request_id", F.desc("due_date")],
        limit,
    )

    def update_state(state: Column, entry: Column) -> Column:
        active_due_dates = F.filter(
            state.due_dates, lambda due_date: due_date >= entry.loan_date
        )
        latest_first = F.sort_array(
            F.array_append(active_due_dates, entry.due_date), asc=False
        )
        due_dates = F.slice(latest_first, 1, limit)
        granted = F.array_append(state.granted, entry.request_id)
        return (
            F.when(entry.request_id.isNull(), _member_state(due_dates, state.granted))
            .when(F.size(active_due_dates) < limit, _member_state(due_dates, granted))
            .otherwise(state)
        )

    # Stored loans have a null id, so they sort before requests with the same loan date.
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("loan_date", "request_id", "due_date"))
    )
    initial_state = _member_state(
        F.array().cast("array<date>"), F.array().cast("array<bigint>")
    )
    granted = (
        candidates.groupBy("user_id")
        .agg(
            F.aggregate(sorted_entries, initial_state, update_state).granted.alias(
                "granted"
            )
        )
        .select(F.explode("granted").alias("request_id"))
    )
    return granted.unionByName(
        valid_requests.filter(F.col("user_id").isNull()).select("request_id")
    )


def grant_free_copies(valid_requests: DataFrame, stored_loans: DataFrame) -> DataFrame:
    """Return each ``request_id`` whose copy is available for the whole requested period.

    Requests are processed in id order, and granted ones reserve the copy. A request that starts on
    the same day as an earlier one and lasts at least as long can never be granted: either the
    earlier one got the copy, or the same conflict blocks both. Those are pruned before the fold.
    """
    is_stored = F.col("request_id").isNull()
    # Deduplicate to one row per requested period, plus the longest stored loan per loan date.
    periods = (
        _with_stored_loans(valid_requests, stored_loans, "instance_id")
        .groupBy(
            "instance_id",
            "loan_date",
            F.when(~is_stored, F.col("due_date")).alias("asked"),
        )
        .agg(
            F.min("request_id").alias("request_id"), F.max("due_date").alias("due_date")
        )
    )
    due_date_window = Window.partitionBy("instance_id", "loan_date").orderBy("due_date")
    candidates = periods.withColumn(
        "first_to_ask", F.min("request_id").over(due_date_window)
    ).filter(is_stored | (F.col("request_id") == F.col("first_to_ask")))

    def grant_if_available(loans: Column, request: Column) -> Column:
        def overlaps(loan: Column) -> Column:
            return (loan.loan_date <= request.due_date) & (
                request.loan_date <= loan.due_date
            )

        return F.when(F.exists(loans, overlaps), loans).otherwise(
            F.array_append(loans, request)
        )

    period = F.struct("request_id", "loan_date", "due_date")
    initial_loans = F.collect_list(F.when(is_stored, period))
    sorted_requests = F.sort_array(F.collect_list(F.when(~is_stored, period)))
    return (
        candidates.groupBy("instance_id")
        .agg(
            F.aggregate(
                sorted_requests, initial_loans, grant_if_available
            ).request_id.alias("holders")
        )
        .select(F.explode("holders").alias("request_id"))
        .dropna()
    )


def _with_stored_loans(
    valid_requests: DataFrame, stored_loans: DataFrame, key: str
) -> DataFrame:
    """Union requests with possibly active stored loans (null ``request_id``); drop null keys."""
    min_loan_date = valid_requests.select(F.min("loan_date")).scalar()
    active_loans = stored_loans.filter(
        ~is_due_before_loan_date() & (F.col("due_date") >= min_loan_date)
    )
    period_columns = [key, "loan_date", "due_date"]
    entries = valid_requests.select(*period_columns, "request_id").unionByName(
        active_loans.select(*period_columns), allowMissingColumns=True
    )
    return entries.filter(F.col(key).isNotNull())


def _member_state(due_dates: Column, granted: Column) -> Column:
    return F.struct(due_dates.alias("due_dates"), granted.alias("granted"))
