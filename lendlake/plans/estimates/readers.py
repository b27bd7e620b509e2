"""Approximate distinct reader counts using mergeable, bounded-size HyperLogLog sketches.

A sketch of ``precision`` p has 2^p registers and a standard error of about 1 / sqrt(2^p). Small
sets use a sparse representation and are counted almost exactly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.ranking import expand_range, number_rows
from lendlake.plans.relations import with_book, with_library
from lendlake.sources.database import Database, Source, open_database
from lendlake.sources.output import OutputTable
from lendlake.sources.scratch import materialize, make_scratch_path

_GRAINS = {
    "library_month": ("library_id", "loan_year", "month_number"),
    "library_year": ("library_id", "loan_year"),
    "year": ("loan_year",),
    "all": (),
}


def approx_readers_per_title(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Return the exact loan count and estimated distinct reader count per borrowed title."""
    db = open_database(spark, source)
    return (
        with_book(db["book_loans"], db)
        .groupBy("title")
        .agg(
            F.count("*").alias("loan_count"),
            F.hll_sketch_estimate(_reader_sketch_agg(precision)).alias(
                "reader_estimate"
            ),
        )
    )


def approx_reader_rollup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    precision: int = 14,
) -> DataFrame:
    """Store a sketch per library and month in ``<output>/reader_sketches``, and roll them up."""
    db = open_database(spark, source)
    monthly_sketches = (
        _get_library_loans(db)
        .groupBy(
            "library_id",
            F.year("loan_date").alias("loan_year"),
            F.month("loan_date").alias("month_number"),
        )
        .agg(_reader_sketch_agg(precision).alias("readers"))
    )
    sketch_table = OutputTable(
        spark, f"{output or make_scratch_path(spark, 'sketches')}/reader_sketches"
    )
    sketch_table.replace(monthly_sketches)
    return roll_up_reader_sketches(sketch_table.read())


def roll_up_reader_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readers per library and month, per library and year, per year and overall."""
    dimensions = _GRAINS["library_month"]
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(
                F.when(F.lit(name in group_keys), F.col(name)).alias(name)
                for name in dimensions
            ),
        )
        for grain, group_keys in _GRAINS.items()
    ]
    return (
        sketches.select(F.inline(F.array(*grouping_sets)), "readers")
        .groupBy("grain", *dimensions)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("reader_estimate"))
    )


def approx_library_reader_overlap(
    spark: SparkSession, source: Source, *, precision: int = 16
) -> DataFrame:
    """Estimate reader union and intersection sizes for each pair of libraries with readers.

    Loans are aggregated to one sketch per library before the self-join, so each output row needs
    one sketch comparison regardless of the number of members.
    """
    db = open_database(spark, source)
    sketches = materialize(
        _get_library_loans(db)
        .groupBy("library_id")
        .agg(_reader_sketch_agg(precision).alias("readers"))
    )
    libraries = materialize(number_rows(sketches, ["library_id"])).withColumn(
        "estimate", F.hll_sketch_estimate("readers")
    )
    other_libraries = libraries.toDF(*(f"other_{name}" for name in libraries.columns))
    prev_number = F.col("other_number") - 1
    pairs = expand_range(
        other_libraries.filter(prev_number > 0), F.lit(1), prev_number
    ).join(libraries, "number")

    # Clamp the union estimate between the size of the larger set and the sum of both sizes.
    estimate_sum = F.col("estimate") + F.col("other_estimate")
    union_estimate = F.hll_sketch_estimate(F.hll_union("readers", "other_readers"))
    clamped_union = F.least(
        F.greatest(union_estimate, "estimate", "other_estimate"), estimate_sum
    )
    return pairs.withColumn("either_estimate", clamped_union).select(
        "library_id",
        "other_library_id",
        "either_estimate",
        (estimate_sum - F.col("either_estimate")).alias("shared_estimate"),
    )


def _reader_sketch_agg(precision: int) -> Column:
    return F.hll_sketch_agg("user_id", precision)


def _get_library_loans(db: Database) -> DataFrame:
    return with_library(db["book_loans"].filter(F.col("user_id").isNotNull()), db)
