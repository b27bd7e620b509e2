"""Streaming jobs that ingest and validate incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.admission import date_violation
from lendlake.operators.constraints import ACCEPTED
from lendlake.operators.joins import with_match_flag, semi_join
from lendlake.plans.lending.desk import LoanRequestProcessor
from lendlake.plans.relations import filter_db_to_batch
from lendlake.plans.staging import filter_by_table
from lendlake.policy import LOAN_LIMIT
from lendlake.sources.database import Source, open_database
from lendlake.sources.journal import Journal
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import TABLES
from lendlake.sources.scratch import make_scratch_path
from lendlake.streaming.runner import Pacing, read_stream, run_stream


def stream_land_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Append deduplicated requests to ``<output>/landed_requests`` and return that table.

    Requests with missing or reversed dates go to ``<output>/quarantine/landed_requests`` instead.
    """
    output = output or make_scratch_path(spark, "landed")
    landed = OutputTable(spark, f"{output}/landed_requests")
    quarantine = OutputTable(spark, f"{output}/quarantine/landed_requests")

    def process_batch(requests: DataFrame, batch_name: str) -> None:
        validated = requests.withColumn("reason", date_violation())
        landed.append(
            validated.filter(F.col("reason").isNull()).drop("reason"), batch_name
        )
        quarantine.append(validated.filter(F.col("reason").isNotNull()), batch_name)

    stream = read_stream(open_database(spark, source), "loan_requests", pacing)
    run_stream(
        stream.dropDuplicates(["request_id"]),
        process_batch,
        f"{output}/checkpoints/landing",
        pacing,
    )
    return landed.read()


def admit_loan_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    limit: int = LOAN_LIMIT,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Accept or reject incoming loan requests and return the decision counts per member.

    Each micro-batch uses the same ``LoanRequestProcessor`` as the batch job, which persists
    decisions and member loans in ``output``. This spreads a high-volume member's requests across
    the cluster, whereas a state store would send them all to one task and cause skew.
    """
    output = output or make_scratch_path(spark, "admitted")
    db = open_database(spark, source)
    processor = LoanRequestProcessor(db, output, limit)

    def process_batch(requests: DataFrame, batch_name: str) -> None:
        processor.submit(requests, db=filter_db_to_batch(db, requests))

    stream = read_stream(db, "loan_requests", pacing)
    run_stream(stream, process_batch, f"{output}/checkpoints/admission", pacing)
    status = F.col("status")
    return (
        processor.decisions.read()
        .groupBy("user_id")
        .agg(
            F.count_if(status == ACCEPTED).alias("accepted_count"),
            F.count_if(status == "over_limit").alias("over_limit_count"),
            F.count_if(~status.isin(ACCEPTED, "over_limit")).alias("invalid_count"),
        )
    )


def stream_hold_orphan_copies(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Release staged copies to ``<output>/released_copies`` once the referenced book exists.

    A copy that arrives before its book is buffered with no timeout. Returns every copy with its
    status: the release reason ("no_book", "stored_book", "staged_book") or "waiting".
    """
    output = output or make_scratch_path(spark, "copies")
    db = open_database(spark, source)
    staged_books = Journal(spark, f"{output}/staged_book_ids")
    pending = KeyedTable(spark, f"{output}/held_copies", ["book_id", "row_id"])
    released = OutputTable(spark, f"{output}/released_copies")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        book_ids = (
            filter_by_table(batch_df, "books").select("book_id").dropna().distinct()
        )
        staged_books.append(staged_books.unrecorded(book_ids, "book_id"), batch_name)

        new_copies = filter_by_table(batch_df, "book_instances")
        copies = _with_book_status(new_copies, db["books"], staged_books.read())
        is_waiting = F.col("status") == "waiting"

        # Each book is journalled once, so a pending copy matches it in exactly one batch.
        resolved = copies.limit(0)
        if pending.exists:
            resolved = pending.read_matching(
                staged_books.read_batch(batch_name), ["book_id"]
            )
        resolved = resolved.withColumn("status", F.lit("staged_book"))
        released.append(copies.filter(~is_waiting).unionByName(resolved), batch_name)
        pending.upsert(copies.filter(is_waiting), batch_name, removed=resolved)

    stream = (
        read_stream(db, "staged_rows", pacing)
        .filter(F.col("table_name").isin("books", "book_instances"))
        .select("row_id", "table_name", *TABLES["book_instances"].schema.names)
    )
    run_stream(
        stream.dropDuplicates(["row_id"]),
        process_batch,
        f"{output}/checkpoints/copies",
        pacing,
    )
    return (
        released.read()
        .unionByName(pending.read())
        .select("row_id", "book_id", "status")
    )


def _with_book_status(
    copies: DataFrame, stored_books: DataFrame, staged_books: DataFrame
) -> DataFrame:
    book_ids = copies.select("book_id").distinct()
    flagged = copies
    for flag, books in (("is_stored", stored_books), ("is_staged", staged_books)):
        flagged = with_match_flag(
            flagged, semi_join(books, book_ids, "book_id"), "book_id", flag
        )
    status = (
        F.when(F.col("book_id").isNull(), "no_book")
        .when(F.col("is_stored"), "stored_book")
        .when(F.col("is_staged"), "staged_book")
        .otherwise("waiting")
    )
    return flagged.select(*copies.drop("table_name").columns, status.alias("status"))
