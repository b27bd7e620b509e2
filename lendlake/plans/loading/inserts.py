"""Insert staged rows into the catalogue and member tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.literals import parse_literal
from lendlake.operators import constraints
from lendlake.operators.joins import with_match_flag, union_all
from lendlake.operators.keys import assign_surrogate_keys_per_table
from lendlake.plans.side_by_side import run_concurrently
from lendlake.plans.staging import (
    get_staged_keys,
    filter_by_table,
    get_stored_keys,
    with_missing_columns,
)
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.journal import Journal
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import (
    STAGING_TARGETS,
    TABLES,
    ColumnSpec,
    TableSpec,
    group_by_dependency_level,
)
from lendlake.sources.scratch import Scratch, make_scratch_path


def parse_staged_literals(spark: SparkSession, source: Source) -> DataFrame:
    """Parse staged date and time literals and mark each as valid, invalid or missing."""
    literals = [
        F.when(F.col("table_name") == name, _parse_literal_column(column))
        for name in STAGING_TARGETS
        for column in TABLES[name].values
        if column.literal
    ]
    is_valid = F.col("date_value").isNotNull() | F.col("seconds_value").isNotNull()
    status = (
        F.when(F.col("missing"), "missing").when(is_valid, "valid").otherwise("invalid")
    )
    return (
        open_database(spark, source)["staged_rows"]
        .select("row_id", F.inline(F.array(*literals)))
        .filter(F.col("column_name").isNotNull())
        .select(
            "row_id",
            "column_name",
            status.alias("status"),
            "date_value",
            "seconds_value",
        )
        .distinct()
    )


def assign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign its table's next surrogate key to each staged row with no key, without validation."""
    db = open_database(spark, source)
    staged_df = get_staged_keys(db).withColumn("assigned", F.col("row_key").isNull())
    keyed_df = staged_df.filter(~F.col("assigned"))
    used_keys_df = get_stored_keys(db).unionByName(
        keyed_df.select("table_name", "row_key")
    )
    assigned_df = assign_surrogate_keys_per_table(
        staged_df.filter("assigned"), used_keys_df, "row_key", "row_id"
    )
    return keyed_df.unionByName(assigned_df)


def append_rows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Cast, validate and key the staged rows, append the valid ones, and return each row's status.

    Accepted rows are appended to the working tables in ``output`` and rejected rows to
    ``<output>/quarantine/staged_rows``. A row may reference any accepted row in the same batch.
    Rows processed by an earlier run are not revalidated. With ``strict``, any rejection fails the
    job before anything is written.
    """
    output = output or make_scratch_path(spark, "appended")
    db = open_database(spark, source)
    journal = Journal(spark, f"{output}/insert_decisions")
    _apply_journal(journal, db, output)
    with Scratch(spark) as scratch:
        batch_df = scratch.save(
            _cluster_by_table(
                journal.unrecorded(db["staged_rows"].distinct(), "row_id")
            )
        )
        if not (journal.exists and batch_df.isEmpty()):
            decisions_df = _compute_insert_decisions(
                batch_df, db.with_working_copies(output, *STAGING_TARGETS), scratch
            )
            if strict:
                constraints.require_all_accepted(decisions_df)
            journal.record(_cluster_by_table(decisions_df))
            _apply_journal(journal, db, output)
    return journal.read().select("row_id", "table_name", "status", "row_key")


def _parse_literal_column(column: ColumnSpec) -> Column:
    text = F.col(column.name)
    values = {"date": F.lit(None).cast("date"), "time": F.lit(None).cast("int")}
    values[column.literal] = parse_literal(text, column.literal)
    return F.struct(
        F.lit(column.name).alias("column_name"),
        text.isNull().alias("missing"),
        values["date"].alias("date_value"),
        values["time"].alias("seconds_value"),
    )


def _cluster_by_table(df: DataFrame) -> DataFrame:
    """Sort within partitions so reads filtered to one table can skip other Parquet pages."""
    return df.sortWithinPartitions("table_name", "row_id")


def _compute_insert_decisions(
    batch_df: DataFrame, db: Database, scratch: Scratch
) -> DataFrame:
    """Add ``status`` and ``row_key`` to the batch, validating one dependency level at a time."""
    keys_by_table = {
        name: db[name].select(TABLES[name].key) for name in STAGING_TARGETS
    }
    validated_dfs, accepted_dfs = [], []
    for table_names in group_by_dependency_level(STAGING_TARGETS):
        level_df = union_all(
            _validate_rows(batch_df, db.spec(name), keys_by_table)
            for name in table_names
        )
        validated_dfs.append(scratch.save(level_df))
        accepted_dfs.append(
            scratch.save(
                _accept_rows(validated_dfs[-1], get_stored_keys(db, table_names))
            )
        )
        for name in table_names:
            keys_by_table[name] = keys_by_table[name].union(
                filter_by_table(accepted_dfs[-1], name).select("row_key")
            )

    accepted_keys_df = union_all(accepted_dfs).withColumnRenamed(
        "row_key", "accepted_key"
    )
    combined_df = union_all(validated_dfs).unionByName(
        accepted_keys_df, allowMissingColumns=True
    )
    results_df = combined_df.groupBy("row_id").agg(
        *(F.max(name).alias(name) for name in ("fault", "row_key", "accepted_key"))
    )
    status = (
        F.when(~F.col("table_name").isin(*STAGING_TARGETS), "unknown_table")
        .when(F.col("accepted_key").isNotNull(), constraints.ACCEPTED)
        .otherwise(F.coalesce("fault", F.lit("duplicate_key")))
    )
    row_key = F.coalesce("accepted_key", "row_key")
    joined_df = batch_df.join(results_df, "row_id", "left")
    return joined_df.select(
        *batch_df.columns, status.alias("status"), row_key.alias("row_key")
    )


def _validate_rows(
    batch_df: DataFrame, spec: TableSpec, keys_by_table: dict[str, DataFrame]
) -> DataFrame:
    """Return the supplied key and first ``fault`` of each of a table's rows.

    Duplicate keys within the batch are not checked here.
    """
    parent_dfs = {
        column.name: keys_by_table[column.parent] for column in spec.references
    }
    df = with_missing_columns(filter_by_table(batch_df, spec.name), spec)
    df = constraints.flag_unknown_references(df, parent_dfs)
    df = with_match_flag(df, keys_by_table[spec.name], spec.key, "key_stored")
    violation = constraints.first_violation(
        bad_literal=constraints.any_column_matches(
            constraints.is_bad_literal, spec.values
        ),
        **constraints.value_violations(spec.values),
        unknown_reference=F.col("unknown_reference"),
        duplicate_key=F.col("key_stored"),
    )
    supplied_key = F.col(spec.key).alias("row_key")
    return df.select("row_id", "table_name", supplied_key, violation.alias("fault"))


def _accept_rows(validated_df: DataFrame, stored_keys_df: DataFrame) -> DataFrame:
    """Keep the first valid row per supplied key, and assign keys to valid rows that have none."""
    valid_df = validated_df.filter(F.col("fault").isNull()).drop("fault")
    keyed_df = valid_df.filter(F.col("row_key").isNotNull())
    null_key_df = valid_df.filter(F.col("row_key").isNull())
    deduplicated_df = keyed_df.groupBy("table_name", "row_key").agg(
        F.min("row_id").alias("row_id")
    )
    used_keys_df = stored_keys_df.unionByName(keyed_df.drop("row_id"))
    return deduplicated_df.unionByName(
        assign_surrogate_keys_per_table(null_key_df, used_keys_df, "row_key", "row_id")
    )


def _apply_journal(journal: Journal, db: Database, output: str) -> None:
    """Replay pending journal entries to the tables, parents first, and then to the quarantine."""
    if not journal.exists:
        return

    def append_accepted_rows(name: str) -> None:
        table = db.working_copy(name, output)
        spec = Database(db.spark, output).spec(name)
        journal.forward(
            table, lambda decisions_df: _cast_accepted_rows(decisions_df, spec)
        )

    for table_names in group_by_dependency_level(STAGING_TARGETS):
        run_concurrently(db.spark, append_accepted_rows, table_names)
    quarantine = OutputTable(db.spark, f"{output}/quarantine/staged_rows")
    journal.forward(quarantine, constraints.refused_rows)


def _cast_accepted_rows(decisions_df: DataFrame, spec: TableSpec) -> DataFrame:
    accepted_df = with_missing_columns(
        constraints.filter_accepted(filter_by_table(decisions_df, spec.name)), spec
    )
    typed_columns = map(constraints.converted, spec.values)
    return accepted_df.select(F.col("row_key").alias(spec.key), *typed_columns)
