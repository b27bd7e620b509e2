"""Insert typed rows into a single table, either directly or in a script with schema changes."""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.errors import SchemaError
from lendlake.operators import constraints
from lendlake.operators.joins import with_match_flag, union_all
from lendlake.operators.keys import assign_surrogate_keys
from lendlake.plans.loading.migrations import SchemaChange, apply_change
from lendlake.plans.staging import with_missing_columns
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import STAGING_TARGETS, TABLES, TableSpec
from lendlake.sources.scratch import Scratch, make_scratch_path

# A DataFrame or a path to Parquet data.
Rows = DataFrame | str


class Insert(NamedTuple):
    table_name: str
    rows: Rows
    order_by: str | None = None


Step = Insert | SchemaChange


def insert_rows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str,
    rows: Rows,
    order_by: str | None = None,
    batch: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert typed rows into any table except ``book_loans`` and return each with its ``status``.

    Columns are matched by name and default to null; unknown columns and type mismatches raise an
    error. Rows without a key get the next surrogate keys, ordered by ``order_by`` if given. It must
    name an extra column of unique bigints, which is returned as ``arrival``. ``given_id`` holds the
    supplied key; if several otherwise valid rows supply the same key, all are rejected.

    Accepted rows go to ``<output>/<table>``, rejected rows to ``<output>/quarantine/typed_rows``.
    With ``strict``, any rejection fails the job before anything is written. Passing a ``batch``
    name makes the insert idempotent.
    """
    if table not in STAGING_TARGETS:
        raise SchemaError(
            f"Rows go to one of {', '.join(STAGING_TARGETS)}, not to {table}"
        )
    output = output or make_scratch_path(spark, "inserted")
    db = open_database(spark, source)
    decisions_table = OutputTable(
        spark, f"{output}/typed_inserts/{table}/{batch or uuid4().hex}"
    )
    if not decisions_table.exists:
        working_db = db.with_working_copies(output, *STAGING_TARGETS)
        input_df = spark.read.parquet(rows) if isinstance(rows, str) else rows
        with Scratch(spark) as scratch:
            aligned_df = scratch.save(
                _align_to_schema(input_df, working_db.spec(table), order_by)
            )
            decisions_df = _judge(
                aligned_df, working_db.spec(table), working_db, scratch
            )
            if strict:
                constraints.require_all_accepted(decisions_df)
            decisions_table.replace(decisions_df)

    decisions_df = decisions_table.read()
    key = TABLES[table].key
    value_columns = decisions_df.drop("arrival", "given_id", key, "status").columns
    accepted_df = constraints.filter_accepted(decisions_df).select(key, *value_columns)
    db.working_copy(table, output).append(accepted_df, batch)
    record_json = F.to_json(F.struct(F.col("given_id").alias(key), *value_columns))
    rejected_df = constraints.refused_rows(decisions_df).select(
        F.lit(table).alias("table_name"), record_json.alias("record"), "status"
    )
    quarantine = OutputTable(spark, f"{output}/quarantine/typed_rows")
    quarantine.append(rejected_df, batch and f"{table} {batch}")
    return decisions_df


def run_script(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    name: str,
    steps: Sequence[Step],
) -> DataFrame:
    """Apply inserts and schema changes to the working tables in order, and return row statuses.

    Each insert is validated against the schema and constraints in effect at that step. Steps run
    once per script ``name``, so an interrupted script resumes and newly appended steps run next
    time.
    """
    output = output or make_scratch_path(spark, "script")
    db = open_database(spark, source)
    result_schema = (
        "step int, table_name string, arrival long, row_key long, status string"
    )
    result_dfs = [spark.read.schema(result_schema).parquet()]
    for step_number, step in enumerate(steps, start=1):
        table = step.table_name
        batch = f"{name} step-{step_number}"
        if isinstance(step, Insert):
            decisions_df = insert_rows(
                spark,
                db,
                output,
                table=table,
                rows=step.rows,
                order_by=step.order_by,
                batch=batch,
            )
            key = TABLES[table].key
            step_df = decisions_df.select(
                F.lit(step_number), F.lit(table), "arrival", key, "status"
            )
            result_dfs.append(step_df.toDF(*result_dfs[0].columns))
        else:
            apply_change(db, step, output, batch)
    return union_all(result_dfs)


def _align_to_schema(
    rows: DataFrame, spec: TableSpec, order_by: str | None
) -> DataFrame:
    column_types = {
        column.name: column.data_type.simpleString() for column in spec.columns
    }
    for name, actual_type in rows.dtypes:
        expected_type = "bigint" if name == order_by else column_types.get(name)
        if expected_type is None:
            raise SchemaError(f"{spec.name} has no column {name}")
        if actual_type not in (expected_type, "void"):
            raise SchemaError(
                f"{spec.name}.{name} should be {expected_type} but is {actual_type}"
            )
    arrival_order = F.col(order_by) if order_by else F.monotonically_increasing_id()
    typed_columns = (
        F.col(column.name).cast(column.data_type) for column in spec.columns
    )
    return with_missing_columns(rows, spec).select(
        arrival_order.alias("arrival"), *typed_columns
    )


def _judge(
    rows: DataFrame, spec: TableSpec, db: Database, scratch: Scratch
) -> DataFrame:
    key = spec.key
    stored_keys_df = db[spec.name].select(spec.key)
    is_valid = F.col("fault").isNull()
    parent_dfs = {column.name: db[column.parent] for column in spec.references}
    flagged_df = constraints.flag_unknown_references(rows, parent_dfs)
    flagged_df = with_match_flag(flagged_df, stored_keys_df, key, "taken")
    violation = constraints.first_violation(
        **constraints.value_violations(spec.values),
        unknown_reference=F.col("unknown_reference"),
        duplicate_key=F.col("taken"),
    )
    validated_df = scratch.save(
        flagged_df.select(*rows.columns, violation.alias("fault"))
    )
    duplicate_keys_df = constraints.find_duplicate_keys(
        validated_df.filter(is_valid), key
    )
    status = F.coalesce(
        "fault",
        F.when(F.col("contested"), "duplicate_key"),
        F.lit(constraints.ACCEPTED),
    )
    statuses_df = with_match_flag(
        validated_df, duplicate_keys_df, key, "contested"
    ).withColumns({"status": status, "given_id": F.col(key)})

    accepted_df = constraints.filter_accepted(statuses_df).withColumns(
        {column.name: constraints.as_stored(column) for column in spec.values}
    )
    keyed_df = accepted_df.dropna(subset=key)
    used_keys_df = stored_keys_df.union(keyed_df.select(key))
    assigned_df = assign_surrogate_keys(
        accepted_df.filter(F.col(key).isNull()), used_keys_df, key, "arrival"
    )
    rejected_df = constraints.refused_rows(statuses_df).withColumn(
        key, F.lit(None).cast("long")
    )
    decisions_df = union_all([keyed_df, assigned_df, rejected_df])
    return decisions_df.select("arrival", "given_id", *spec.schema.names, "status")
