"""Sessionization and time-range joins for requests, both based on fixed time buckets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import (
    MICROS_PER_SECOND,
    time_bucket_start,
    wall_clock_micros,
)
from lendlake.operators.joins import skew_join


def aggregate_request_spans(requests: DataFrame, gap_micros: int) -> DataFrame:
    """Compute ``first_at``, ``last_at`` and ``request_count`` per ``user_id`` and time bucket.

    The bucket width equals the session gap, so a member's requests in one bucket belong to the
    same visit. Each member has at most one row per bucket, regardless of request volume.
    """
    bucket = time_bucket_start(wall_clock_micros(F.col("requested_at")), gap_micros)
    spans = requests.groupBy("user_id", bucket.alias("slot")).agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count("*").alias("request_count"),
    )
    return spans.drop("slot")


def with_visit_start(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Add ``visit_start`` per member, starting a new visit after any gap over ``gap_micros``."""
    user_window = Window.partitionBy("user_id").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = wall_clock_micros(F.col("first_at")) - wall_clock_micros(previous_end)
    visit_start = F.when(gap.isNull() | (gap > gap_micros), F.col("first_at"))
    marked = spans.withColumn("visit_start", visit_start)
    return marked.withColumn("visit_start", F.max("visit_start").over(user_window))


def find_competing_requests(
    requests: DataFrame, other_requests: DataFrame, gap_micros: int
) -> DataFrame:
    """Match requests to ``other_requests`` for the same copy by another member within the gap.

    Returns ``instance_id``, ``request_id``, ``other_id``, ``gap_seconds`` and ``comes_first``,
    which is true if the request is the earlier of the two, with ties going to the lower id.

    Each request is first joined to competing members in the same and adjacent time buckets, then
    to their requests. This avoids self-joining one member's burst of requests for a copy.
    """
    request_micros = wall_clock_micros(F.col("requested_at"))
    bucket = time_bucket_start(request_micros, gap_micros)
    probe_buckets = F.explode(F.array(bucket - gap_micros, bucket, bucket + gap_micros))
    probes = requests.select(
        "instance_id",
        probe_buckets.alias("slot"),
        "request_id",
        "user_id",
        request_micros.alias("at"),
    )
    targets = other_requests.select(
        "instance_id",
        bucket.alias("slot"),
        F.col("user_id").alias("rival"),
        F.col("request_id").alias("other_id"),
        request_micros.alias("other_at"),
    )
    member_ranges = targets.groupBy("instance_id", "slot", "rival").agg(
        (F.min("other_at") - gap_micros).alias("reach_from"),
        (F.max("other_at") + gap_micros).alias("reach_to"),
    )
    candidates = skew_join(probes, member_ranges, ["instance_id", "slot"]).filter(
        (F.col("user_id") != F.col("rival"))
        & F.col("at").between(F.col("reach_from"), F.col("reach_to"))
    )
    gap = F.abs(F.col("other_at") - F.col("at"))
    return (
        skew_join(candidates, targets, ["instance_id", "slot", "rival"])
        .filter(gap <= gap_micros)
        .select(
            "instance_id",
            "request_id",
            "other_id",
            F.floor(gap / MICROS_PER_SECOND).cast("int").alias("gap_seconds"),
            (F.array("at", "request_id") < F.array("other_at", "other_id")).alias(
                "comes_first"
            ),
        )
    )
