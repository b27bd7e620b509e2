"""Streaming jobs that sessionize requests and detect competing requests for a copy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import MICROS_PER_MINUTE
from lendlake.operators.joins import semi_join
from lendlake.operators.proximity import (
    aggregate_request_spans,
    find_competing_requests,
    with_visit_start,
)
from lendlake.sources.database import Source, open_database
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.output import OutputTable
from lendlake.sources.scratch import make_scratch_path
from lendlake.streaming.runner import Pacing, read_stream, run_stream


def stream_member_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    gap_minutes: int = 30,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Sessionize each member's requests into visits and upsert them into ``<output>/visits``.

    A gap longer than ``gap_minutes`` ends a visit. New requests are merged with the member's
    stored visits, so a late request can extend a visit or merge two. The superseded visit is
    deleted in the same write.
    """
    output = output or make_scratch_path(spark, "visits")
    visits = KeyedTable(spark, f"{output}/visits", ["user_id", "first_at"])
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def process_batch(requests: DataFrame, batch_name: str) -> None:
        spans = aggregate_request_spans(requests, gap_micros).withColumn(
            "is_new", F.lit(True)
        )
        if visits.exists:
            is_recent = F.col("last_at") >= _lookback_start(requests, gap_minutes)
            stored_visits = visits.read_matching(requests, ["user_id"], is_recent)
            spans = spans.unionByName(stored_visits.withColumn("is_new", F.lit(False)))
        spans = with_visit_start(spans, gap_micros)
        merged = spans.groupBy("user_id", F.col("visit_start").alias("first_at")).agg(
            F.max("last_at").alias("last_at"),
            F.sum("request_count").alias("request_count"),
            F.bool_or("is_new").alias("changed"),
        )
        superseded = spans.filter(
            ~F.col("is_new") & (F.col("first_at") != F.col("visit_start"))
        )
        changed = merged.filter("changed").drop("changed")
        visits.upsert(changed, batch_name, removed=superseded.select(*changed.columns))

    stream = _read_deduplicated_requests(spark, source, pacing, "user_id")
    run_stream(stream, process_batch, f"{output}/checkpoints/visits", pacing)
    return visits.read()


def stream_contested_copies(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    gap_minutes: int = 10,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Append an alert to ``<output>/contested_copies`` when two members request the same copy.

    Each pair of such requests at most ``gap_minutes`` apart produces one alert, emitted by the
    batch containing whichever request arrives last.
    """
    output = output or make_scratch_path(spark, "contested")
    alerts = OutputTable(spark, f"{output}/contested_copies")
    history = OutputTable(spark, f"{output}/copy_requests")
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def process_batch(requests: DataFrame, batch_name: str) -> None:
        pairs = find_competing_requests(requests, requests, gap_micros).filter(
            "comes_first"
        )
        if history.exists:
            is_recent = F.col("requested_at") >= _lookback_start(requests, gap_minutes)
            instance_ids = requests.select("instance_id").distinct()
            past_requests = semi_join(
                history.read().filter(is_recent), instance_ids, "instance_id"
            )
            pairs = pairs.unionByName(
                find_competing_requests(requests, past_requests, gap_micros)
            )
        alerts.append(_build_alerts(pairs), batch_name)
        history.append(requests, batch_name)

    stream = _read_deduplicated_requests(
        spark, source, pacing, "instance_id", "user_id"
    )
    run_stream(stream, process_batch, f"{output}/checkpoints/contested", pacing)
    return alerts.read()


def _read_deduplicated_requests(
    spark: SparkSession, source: Source, pacing: Pacing, *required_columns: str
) -> DataFrame:
    stream = read_stream(open_database(spark, source), "loan_requests", pacing)
    valid_requests = stream.select(
        "request_id", "requested_at", *required_columns
    ).dropna()
    return valid_requests.dropDuplicates(["request_id"])


def _lookback_start(requests: DataFrame, gap_minutes: int) -> Column:
    """Return the earliest timestamp within ``gap_minutes`` of any request in the batch."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    return requests.select(F.min("requested_at") - gap).scalar()


def _build_alerts(pairs: DataFrame) -> DataFrame:
    comes_first = F.col("comes_first")
    request_id = F.col("request_id")
    other_id = F.col("other_id")
    return pairs.select(
        F.when(comes_first, request_id).otherwise(other_id).alias("first_request_id"),
        F.when(comes_first, other_id).otherwise(request_id).alias("second_request_id"),
        "instance_id",
        "gap_seconds",
    )
