"""Set similarity joins and fuzzy word matching without all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.cooccurrence import tiled_pairs
from lendlake.operators.joins import semi_join, skew_join
from lendlake.sources.scratch import Scratch, materialize

# Absorbs floating-point error that would push a whole-number bound up to the next integer.
_ROUNDING_TOLERANCE = 1e-9


def find_similar_sets(links: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find pairs ``item`` < ``other`` whose group sets have Jaccard ``similarity`` >= ``threshold``.

    ``links`` holds distinct ``item`` and ``group`` rows; sets smaller than ``min_size`` are
    excluded. Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): similar sets must overlap
    within their rarest groups, so frequent groups generate no candidate pairs. They still count
    when candidates are verified, so there are no false negatives.
    """
    with Scratch(links.sparkSession) as scratch:
        marked_links = scratch.save(
            _mark_prefixes(scratch.save(links), threshold, min_size)
        )
        is_rare = F.col("group_size") <= F.col("rare_up_to")
        candidates = scratch.save(
            _generate_candidate_pairs(marked_links.filter(is_rare), threshold)
        )

        suffix_links = marked_links.filter(~is_rare).select("item", "group")
        other_links = marked_links.select(F.col("item").alias("other"), "group")
        suffix_matches = semi_join(
            skew_join(candidates, suffix_links, "item"), other_links, ["other", "group"]
        )
        overlap = F.sum("shared")
        return materialize(
            candidates.unionByName(
                suffix_matches.drop("group").withColumn("shared", F.lit(1))
            )
            .groupBy("item", "other", "sizes")
            .agg((overlap / (F.col("sizes") - overlap)).alias("similarity"))
            .filter(F.col("similarity") >= threshold)
            .select(
                F.least("item", "other").alias("item"),
                F.greatest("item", "other").alias("other"),
                "similarity",
            )
        )


def one_edit_patterns(word: Column) -> Column:
    """Build an array of wildcard patterns for matching words within edit distance 1.

    A pattern is the text before and after a wildcard for zero or one character. Two non-empty
    words share a pattern if and only if they are within one edit, so words can be grouped by
    pattern without pairwise comparison.
    """
    length = F.length(word)

    def build_pattern(position: Column, width: int) -> Column:
        prefix = F.left(word, position)
        suffix = F.substr(word, position + width + 1)
        return F.struct(prefix.alias("before"), suffix.alias("after"))

    insertions = F.transform(
        F.sequence(F.lit(0), length), lambda position: build_pattern(position, 0)
    )
    substitutions = F.transform(
        F.sequence(F.lit(0), length - 1), lambda position: build_pattern(position, 1)
    )
    return F.concat(insertions, substitutions)


def _mark_prefixes(links: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Add each item's set ``size``, prefix cutoff ``rare_up_to`` and ``frequent`` group count.

    The cutoff comes from the item's histogram of group sizes, which stays small even for huge sets.
    """
    sized_links = skew_join(
        links, links.groupBy("group").agg(F.count("*").alias("group_size")), "group"
    )
    item_window = Window.partitionBy("item")
    size = F.col("size")
    min_overlap = F.greatest(
        threshold * size, _min_required_overlap(size + min_size, threshold)
    )
    cutoffs = (
        sized_links.groupBy("item", "group_size")
        .count()
        .withColumn("size", F.sum("count").over(item_window))
        .withColumn(
            "frequent", size - F.sum("count").over(item_window.orderBy("group_size"))
        )
        .filter(
            (size >= min_size) & (F.col("frequent") < min_overlap - _ROUNDING_TOLERANCE)
        )
        .groupBy("item", "size")
        .agg(
            F.min("group_size").alias("rare_up_to"), F.max("frequent").alias("frequent")
        )
    )
    return skew_join(sized_links, cutoffs, "item")


def _generate_candidate_pairs(prefix_links: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs with their ``shared`` rare group count and combined set ``sizes``.

    ``item`` has the lower cutoff, so any other shared group is among its frequent groups.
    """
    a, b = F.col("a"), F.col("b")
    sizes_compatible = (
        F.least(a.size, b.size)
        >= threshold * F.greatest(a.size, b.size) - _ROUNDING_TOLERANCE
    )
    a_first = a.rare_up_to <= b.rare_up_to
    first = F.when(a_first, a).otherwise(b)
    second = F.when(a_first, b).otherwise(a)
    max_overlap = F.col("shared") + F.col("frequent")
    return (
        tiled_pairs(prefix_links.drop("group_size"), F.lit(True))
        .filter(sizes_compatible)
        .groupBy(
            first.item.alias("item"),
            second.item.alias("other"),
            (a.size + b.size).alias("sizes"),
            first.frequent.alias("frequent"),
        )
        .agg(F.count("*").alias("shared"))
        .filter(
            max_overlap
            >= _min_required_overlap(F.col("sizes"), threshold) - _ROUNDING_TOLERANCE
        )
        .drop("frequent")
    )


def _min_required_overlap(combined_size: Column, threshold: float) -> Column:
    return combined_size * threshold / (1 + threshold)
