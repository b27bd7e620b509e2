"""Upsert staged corrections into the book catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import constraints
from lendlake.operators.ranking import top_per_group
from lendlake.plans.staging import filter_by_table, with_missing_columns
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.journal import Journal
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import TABLES
from lendlake.sources.scratch import Scratch, materialize, make_scratch_path


def upsert_books(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert staged books into ``<output>/books`` and return every book with its outcome.

    The latest valid row per ``book_id`` overwrites all of the book's values, or inserts it.
    Invalid rows go to ``<output>/quarantine/staged_books`` with a reason. Rerunning with the same
    feed is idempotent.
    """
    output = output or make_scratch_path(spark, "merged")
    db = open_database(spark, source).with_working_copies(output, "books", "book_types")
    with Scratch(spark) as scratch:
        validated = scratch.save(_validate_books(db))
        quarantine = Journal(spark, f"{output}/quarantine/staged_books")
        staged = validated.select(
            "row_id", "entered_at", *TABLES["books"].schema.names, "reason"
        )
        invalid_rows = staged.filter(F.col("reason").isNotNull()).distinct()
        quarantine.record(quarantine.unrecorded(invalid_rows, "row_id"))
        changes = materialize(
            _detect_changes(validated.filter(F.col("reason").isNull()), db)
        )

    books = OutputTable(spark, f"{output}/books")
    if not (books.exists and changes.isEmpty()):
        unchanged = db["books"].join(changes, "book_id", "left_anti")
        books.replace(unchanged.unionByName(changes.drop("outcome")))
    outcomes = changes.select("book_id", "outcome")
    return (
        books.read().join(outcomes, "book_id", "left").fillna({"outcome": "unchanged"})
    )


def _validate_books(db: Database) -> DataFrame:
    spec = db.spec("books")
    staged = with_missing_columns(filter_by_table(db["staged_rows"], "books"), spec)
    flagged = constraints.flag_unknown_references(
        staged, {"book_type_id": db["book_types"]}
    )
    reason = constraints.first_violation(
        bad_literal=constraints.any_column_matches(
            constraints.is_bad_literal, spec.columns
        ),
        **constraints.value_violations(spec.columns),
        unknown_reference=F.col("unknown_reference"),
    )
    columns = dict.fromkeys([*TABLES["books"].schema.names, *spec.schema.names])
    return flagged.select("row_id", "entered_at", *columns, reason.alias("reason"))


def _detect_changes(valid_rows: DataFrame, db: Database) -> DataFrame:
    """Return the latest row for each book if it is new or changed, with its ``outcome``."""
    spec = db.spec("books")
    latest = top_per_group(
        valid_rows, ["book_id"], [F.desc("entered_at"), F.desc("row_id")], 1
    )
    values = F.struct(*(column.name for column in spec.values))
    existing = db["books"].select("book_id", values.alias("stored"))
    outcome = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    return (
        latest.select(*map(constraints.converted, spec.columns))
        .join(existing, "book_id", "left")
        .filter(~values.eqNullSafe(F.col("stored")))
        .select(*spec.schema.names, outcome.alias("outcome"))
    )
