"""Exact item co-occurrence counts that avoid a full self-join on large groups.

Input is ``links``: distinct rows of a bigint ``item`` and ``group``, such as a book and a reader.

Large groups (hubs) are collected into a bounded ``hubs`` array per item. The hubs two items share
are the intersection of their arrays, and items with identical arrays are processed as one
equivalence class. Pairs are generated only from open links, meaning those not covered by an array:
links to small groups, and hub links beyond the per-item limit. Every link is still counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import (
    repartition_by_size,
    semi_join,
    anti_join,
    skew_join,
    repartition_for_fanout,
)
from lendlake.operators.ranking import top_per_group
from lendlake.sources.scratch import Scratch, materialize

HUB_SIZE = 256
# Bounds row width. An item's hub links beyond this limit fall back to pair generation.
_HUBS_PER_ITEM = 1024
_TILE_SIZE = 512


def tiled_pairs(links: DataFrame, is_open: Column) -> DataFrame:
    """Return each pair of links in a group once, as structs ``a`` and ``b``, where ``a`` is open.

    Large groups are split into tiles, and each pair of tiles gets its own join key to distribute
    the work across the cluster. Groups with no open links are skipped.
    """
    tile_counts = links.groupBy("group").agg(
        F.ceil(F.count_if(is_open) / _TILE_SIZE).alias("rows"),
        F.ceil(F.count("*") / _TILE_SIZE).alias("columns"),
    )
    tiled_links = skew_join(links, tile_counts.filter(F.col("rows") > 0), "group")
    link = F.struct(*links.drop("group").columns, is_open.alias("is_open"))

    def assign_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("item"), F.col(count_col))

    def explode_tiles(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    join_keys = ["group", "row", "column"]
    left = tiled_links.filter(is_open).select(
        "group", assign_tile("rows"), explode_tiles("columns"), link
    )
    right = tiled_links.select(
        "group", explode_tiles("rows"), assign_tile("columns"), link
    )
    joined = repartition_for_fanout(left.toDF(*join_keys, "a"), *join_keys).join(
        right.toDF(*join_keys, "b"), join_keys
    )
    return joined.filter(
        ~F.col("b.is_open") | (F.col("a.item") < F.col("b.item"))
    ).select("a", "b")


def top_partners(
    links: DataFrame, min_shared: int, k: int, hub_size: int = HUB_SIZE
) -> DataFrame:
    """Return each item's top ``k`` partners by shared groups, requiring at least ``min_shared``.

    Output columns are ``item``, ``other``, ``shared`` and ``place``. Ties go to the lower item ID.
    """
    order_by = [F.desc("shared"), "other"]
    with Scratch(links.sparkSession) as scratch:
        eligible_items = scratch.save(
            links.groupBy("item").count().filter(F.col("count") >= min_shared)
        )
        group_sizes = scratch.save(links.groupBy("group").count())
        hubs = scratch.save(group_sizes.filter(F.col("count") > hub_size))
        hub_links = scratch.save(
            semi_join(semi_join(links, hubs, "group"), eligible_items, "item")
        )
        hub_lists = scratch.save(_hub_lists(hub_links, hubs))
        partner_lists = _higher_degree_partners(
            skew_join(anti_join(links, hubs, "group"), eligible_items, "item")
        )
        estimated_pairs = _sum_expression(
            group_sizes.filter(F.col("count") <= hub_size), "count * (count - 1) DIV 2"
        )
        if not hub_lists.filter(F.size("hubs") == _HUBS_PER_ITEM).isEmpty():
            overflow_pairs = scratch.save(_open_pairs(hub_links, hub_lists, scratch))
            partner_lists = partner_lists.unionByName(
                _to_partner_lists(overflow_pairs, eligible_items)
            )
            estimated_pairs += overflow_pairs.count()
        open_pairs = _symmetrize_pairs(
            _count_shared_groups(
                repartition_by_size(partner_lists, estimated_pairs, "item"),
                hub_lists,
                min_shared,
            )
        )
        open_pairs = top_per_group(open_pairs, ["item"], order_by, k).drop("place")

        # Hub-only partners in an equivalence class all tie, so only the lowest IDs can rank top k.
        hub_lists = hub_lists.filter(F.size("hubs") >= min_shared)
        lowest_ids = top_per_group(hub_lists, ["hubs"], ["item"], k + 1).select(
            F.col("hubs").alias("other_hubs"), F.col("item").alias("other")
        )
        class_candidates = skew_join(
            _find_overlapping_hub_lists(hub_lists, min_shared), lowest_ids, "other_hubs"
        )
        hub_pairs = skew_join(
            hub_lists,
            top_per_group(class_candidates, ["hubs"], order_by, k + 1),
            "hubs",
        )

        candidates = (
            open_pairs.unionByName(
                hub_pairs.filter(F.col("item") != F.col("other")).select(
                    *open_pairs.columns
                )
            )
            .groupBy("item", "other")
            .agg(F.max("shared").alias("shared"))
        )
        return materialize(top_per_group(candidates, ["item"], order_by, k))


def partner_counts(links: DataFrame, hub_size: int = HUB_SIZE) -> DataFrame:
    """Count the distinct ``partners`` of each ``item`` that shares a group with another item."""
    with Scratch(links.sparkSession) as scratch:
        hubs = links.groupBy("group").count().filter(F.col("count") > hub_size)
        hub_lists = scratch.save(_hub_lists(links, hubs))
        open_only_pairs = _open_pairs(links, hub_lists, scratch).filter(
            F.col("in_hubs") == 0
        )
        open_counts = open_only_pairs.select(
            F.explode(F.array("item", "other")), F.lit(1)
        )
        hub_counts = skew_join(
            hub_lists, _count_overlapping_items(hub_lists), "hubs"
        ).select("item", F.col("reach") - 1)
        counts = open_counts.union(hub_counts).toDF("item", "partners")
        return materialize(
            counts.groupBy("item").agg(F.sum("partners").alias("partners"))
        )


def _sum_expression(rows: DataFrame, expression: str) -> int:
    return rows.select(F.zeroifnull(F.sum(F.expr(expression)))).first()[0]


def _higher_degree_partners(links: DataFrame) -> DataFrame:
    """For each link in a small group, list the ``others`` in that group with a higher degree.

    Degree is an item's ``count`` of groups, with ties broken by item ID. Pairs are shuffled as
    arrays keyed by the lower-degree item, which limits skew from very common items.
    """
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    groups = links.groupBy("group").agg(sorted_items.alias("items"))
    all_but_last = F.slice("items", 1, F.size("items") - 1)
    others = F.slice("items", F.col("ahead") + 2, F.size("items")).alias("others")
    exploded = groups.select("items", F.posexplode(all_but_last).alias("ahead", "item"))
    return exploded.select("item", others, F.lit(1).cast("long").alias("times"))


def _to_partner_lists(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Convert pair counts to the schema and pair direction of ``_higher_degree_partners``."""
    with_degrees = skew_join(
        skew_join(pairs, degrees, "item"), degrees.toDF("other", "rival"), "other"
    )
    is_forward = F.col("count") <= F.col("rival")
    return with_degrees.select(
        F.when(is_forward, F.col("item")).otherwise(F.col("other")).alias("item"),
        F.array(F.when(is_forward, F.col("other")).otherwise(F.col("item"))).alias(
            "others"
        ),
        F.col("in_open").alias("times"),
    )


def _count_shared_groups(
    partner_lists: DataFrame, hub_lists: DataFrame, min_shared: int
) -> DataFrame:
    """Count ``shared`` groups per pair, including hubs, and keep pairs that reach ``min_shared``.

    ``partner_lists`` is partitioned by item, so the aggregation needs no shuffle. Pairs that cannot
    reach ``min_shared`` even with all of the item's hubs are pruned before joining the partner's.
    """
    pairs = partner_lists.select("item", F.explode("others").alias("other"), "times")
    pair_counts = pairs.groupBy("item", "other").agg(F.sum("times").alias("in_open"))
    empty_hubs = F.array().cast("array<bigint>")
    # A hash join avoids sorting the pairs; each partition has far fewer items than pairs.
    with_item_hubs = pair_counts.join(hub_lists.hint("shuffle_hash"), "item", "left")
    candidates = with_item_hubs.withColumn(
        "hubs", F.coalesce("hubs", empty_hubs)
    ).filter(F.col("in_open") + F.size("hubs") >= min_shared)
    with_both_hubs = skew_join(
        candidates, hub_lists.toDF("other", "other_hubs"), "other", "left"
    )
    with_both_hubs = with_both_hubs.withColumn(
        "other_hubs", F.coalesce("other_hubs", empty_hubs)
    )
    shared_count = (F.col("in_open") + _shared_hubs("hubs", "other_hubs")).alias(
        "shared"
    )
    return with_both_hubs.select("item", "other", shared_count).filter(
        F.col("shared") >= min_shared
    )


def _hub_lists(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Collect the largest ``hubs`` of each ``item`` that is in a hub, sorted by descending size."""
    largest_hubs = top_per_group(
        skew_join(links, hubs, "group"),
        ["item"],
        [F.desc("count"), "group"],
        _HUBS_PER_ITEM,
    )
    sorted_hubs = F.sort_array(F.collect_list(F.struct("place", "group")))
    return largest_hubs.groupBy("item").agg(sorted_hubs["group"].alias("hubs"))


def _open_pairs(links: DataFrame, hub_lists: DataFrame, scratch: Scratch) -> DataFrame:
    """Return pairs joined by an open link, with shared group counts ``in_open`` and ``in_hubs``."""
    hubs = F.coalesce("hubs", F.array().cast("array<bigint>"))
    links_with_hubs = scratch.save(
        skew_join(links, hub_lists, "item", "left").withColumn("hubs", hubs)
    )
    return (
        tiled_pairs(links_with_hubs, ~F.array_contains("hubs", F.col("group")))
        .groupBy(
            F.least("a.item", "b.item").alias("item"),
            F.greatest("a.item", "b.item").alias("other"),
            _shared_hubs("a.hubs", "b.hubs").alias("in_hubs"),
        )
        .agg(F.count("*").alias("in_open"))
    )


def _find_overlapping_hub_lists(hub_lists: DataFrame, min_shared: int) -> DataFrame:
    """Return ``hubs`` and ``other_hubs`` pairs with ``shared >= min_shared``, including self-pairs.

    Uses prefix filtering: two lists that share ``min_shared`` hubs still overlap after each drops
    its largest ``min_shared - 1``, so those hubs are excluded from the self-join.
    """
    classes = hub_lists.select(F.col("hubs").alias("item")).distinct()
    class_links = classes.withColumn(
        "group", F.explode(F.slice("item", min_shared, _HUBS_PER_ITEM))
    )
    class_pairs = tiled_pairs(class_links, F.lit(True)).select(
        "a.item", F.col("b.item").alias("other")
    )
    return (
        _symmetrize_pairs(class_pairs.distinct())
        .union(classes.select("item", "item"))
        .toDF("hubs", "other_hubs")
        .withColumn("shared", _shared_hubs("hubs", "other_hubs").cast("long"))
        .filter(F.col("shared") >= min_shared)
    )


def _count_overlapping_items(hub_lists: DataFrame) -> DataFrame:
    """For each distinct ``hubs`` list, count the items whose lists overlap it as ``reach``.

    Items in its largest hub are counted directly; only its other hubs need pair generation.
    """
    classes = hub_lists.groupBy(F.col("hubs").alias("item")).agg(
        F.count("*").alias("members")
    )
    class_links = classes.withColumn("group", F.explode("item"))
    is_largest = F.col("group") == F.col("item")[0]
    hub_sizes = class_links.groupBy("group").agg(F.sum("members").alias("reach"))
    largest_hub_counts = skew_join(
        class_links.filter(is_largest), hub_sizes, "group"
    ).select("item", "reach")

    class_pairs = _symmetrize_pairs(
        tiled_pairs(class_links, ~is_largest).toDF("item", "other")
    )
    other_hub_counts = (
        class_pairs.filter(~F.array_contains("other.item", F.col("item.item")[0]))
        .select("item.item", F.col("other.item").alias("other"), "other.members")
        .distinct()
        .drop("other")
    )
    counts = largest_hub_counts.union(other_hub_counts).toDF("hubs", "reach")
    return counts.groupBy("hubs").agg(F.sum("reach").alias("reach"))


def _shared_hubs(hubs_col: str, other_hubs_col: str) -> Column:
    """Count shared hubs, avoiding a hash set in the common case of equal or empty arrays."""
    min_size = F.least(F.size(hubs_col), F.size(other_hubs_col))
    is_empty_or_equal = (min_size == 0) | (F.col(hubs_col) == F.col(other_hubs_col))
    return F.when(is_empty_or_equal, min_size).otherwise(
        F.size(F.array_intersect(hubs_col, other_hubs_col))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward = F.struct("item", "other")
    backward = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return pairs.select(
        F.inline(F.array(forward, backward)), *pairs.drop("item", "other").columns
    )
