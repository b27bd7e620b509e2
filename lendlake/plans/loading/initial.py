"""Run the initial load of an empty database from an export."""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import is_due_before_loan_date
from lendlake.operators import constraints
from lendlake.operators.admission import apply_loan_limit
from lendlake.operators.joins import with_match_flag, union_all
from lendlake.plans.reports.batch import run_all_reports
from lendlake.plans.side_by_side import run_concurrently
from lendlake.policy import LOAN_LIMIT, REPORT_DATE
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import TABLES, TableSpec, group_by_dependency_level
from lendlake.sources.scratch import Scratch, make_scratch_path


def create_and_load_database(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    limit: int = LOAN_LIMIT,
) -> DataFrame:
    """Load all ten tables, enforcing every constraint, and return row counts by table and status.

    Parent tables load first and foreign keys must reference loaded rows, so rejections cascade.
    Valid rows keep their keys and are written to ``<output>/<table>``; rejected rows are written
    with their status to ``<output>/quarantine/<table>``. Reruns skip completed tables.
    """
    output = output or make_scratch_path(spark, "database")
    source_db = open_database(spark, source)
    for table_names in group_by_dependency_level():
        run_concurrently(
            spark, lambda name: _load_table(source_db, name, output, limit), table_names
        )

    target_db = Database(spark, output)
    statuses_df = union_all(
        df.select(
            F.lit(name).alias("table_name"), "status", F.col(spec.key).alias("row_key")
        )
        for name, spec in TABLES.items()
        for df in (
            target_db[name].withColumn("status", F.lit("loaded")),
            OutputTable(spark, f"{output}/quarantine/{name}").read(),
        )
    )
    return statuses_df.groupBy("table_name", "status").agg(
        F.count("*").alias("row_count"),
        F.min("row_key").alias("min_key"),
        F.max("row_key").alias("max_key"),
    )


def load_then_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Load ``<output>/database``, write ``<output>/reports``, and return row counts for both."""
    output = output or make_scratch_path(spark, "load-and-report")
    create_and_load_database(spark, source, f"{output}/database")
    target_db = Database(spark, f"{output}/database")
    reports_df = run_all_reports(spark, target_db, f"{output}/reports", as_of=as_of)
    count_dfs = [
        target_db[name].select(F.lit("table"), F.lit(name), F.count("*"))
        for name in TABLES
    ]
    count_dfs.append(reports_df.select(F.lit("report"), "report_name", "row_count"))
    return union_all(df.toDF("kind", "output_name", "row_count") for df in count_dfs)


def _load_table(source_db: Database, name: str, output: str, limit: int) -> None:
    spark = source_db.spark
    table = OutputTable(spark, f"{output}/{name}")
    if table.exists:
        return
    spec = source_db.spec(name)
    with Scratch(spark) as scratch, ExitStack() as cleanup:
        validated_df = _validate_rows(
            source_db.verify(name), spec, Database(spark, output), scratch
        )
        if name == "book_loans":
            validated_df = apply_loan_limit(
                validated_df, None, limit, arrival=spec.key
            ).persist()
            cleanup.callback(validated_df.unpersist)
        # Write the target table last because its existence marks the step as complete.
        rejected_df = validated_df.filter(F.col("fault").isNotNull()).withColumnRenamed(
            "fault", "status"
        )
        OutputTable(spark, f"{output}/quarantine/{name}").replace(rejected_df)
        valid_df = validated_df.filter(F.col("fault").isNull())
        table.replace(valid_df.select(*map(constraints.as_stored, spec.columns)))


def _validate_rows(
    df: DataFrame, spec: TableSpec, target_db: Database, scratch: Scratch
) -> DataFrame:
    """Add a ``fault`` column. Exports are unordered, so all rows sharing a key are rejected."""
    parent_dfs = {column.name: target_db[column.parent] for column in spec.references}
    flagged_df = constraints.flag_unknown_references(df, parent_dfs, scratch)

    # Duplicate keys are rare, and checking for them first shuffles only keys instead of full rows.
    if constraints.has_duplicate_ids(df, spec.key):
        duplicate_keys_df = scratch.save(constraints.find_duplicate_keys(df, spec.key))
        flagged_df = with_match_flag(
            flagged_df, duplicate_keys_df, spec.key, "duplicate_key"
        )
    else:
        flagged_df = flagged_df.withColumn("duplicate_key", F.lit(False))

    violation = constraints.first_violation(
        bad_dates=(
            is_due_before_loan_date() if spec.name == "book_loans" else F.lit(False)
        ),
        **constraints.value_violations(spec.columns),
        unknown_reference=F.col("unknown_reference"),
        duplicate_key=F.col("duplicate_key"),
    )
    return flagged_df.select(*df.columns, violation.alias("fault"))
