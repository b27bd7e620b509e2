"""Exact pairwise comparison of items within buckets of any size.

Pairs are never materialized as rows. Each bucket is split into blocks of bounded size, and each
pair of blocks forms a tile. Tiles are distributed across the cluster and compared as matrices. Most
buckets fit in a single tile.

Items already known to be connected are not compared. Only the remaining outliers are compared with
their whole bucket, so a bucket of near-duplicates takes linear time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import Batches, map_batches, find_run_starts
from lendlake.llm.components import Edges, contract_edges, to_star_edges
from lendlake.operators.joins import skew_join, repartition_for_fanout
from lendlake.sources.scratch import Scratch

_TILE_KEYS = ("bucket", "left_block", "right_block")
_BLOCK_RESULT_SCHEMA = "a long, b long, bucket long, weight double, stray boolean"
# One in this many items of an oversized bucket's first block is a pivot, replicated to every block.
_ITEMS_PER_PIVOT = 16

Block = dict[str, np.ndarray]
# Returns whether each left item matches each right item. Must be symmetric.
MatchFunction = Callable[[Block, Block], np.ndarray]


@dataclass(frozen=True)
class Tile:
    """Two blocks of a bucket, each mapping column names to arrays. They may be the same block."""

    bucket: int
    left: Block
    right: Block

    def once(self, matches: np.ndarray) -> np.ndarray:
        """Remove self-pairs and mirrored pairs from a left-by-right match matrix."""
        return np.triu(matches, 1) if self.left is self.right else matches


def deal_tiles(
    members: DataFrame,
    block_size: int,
    features: DataFrame | None = None,
    is_outlier: Column | bool = True,
) -> DataFrame:
    """Partition ``members`` (distinct ``bucket``, ``item`` rows) into tiles for ``iter_tiles``.

    Each block holds about ``block_size`` items, and two items share a tile if ``is_outlier`` holds
    for at least one. Buckets with identical items are deduplicated, keeping the lowest id.
    ``features`` holds the per-item columns needed for the comparison; it is joined last so that
    only items in a candidate pair are shuffled to tiles.
    """
    flagged = members.withColumns({"stray": F.lit(is_outlier), "weight": F.lit(1)})
    block_counts = _deduplicate_buckets(flagged, *_block_counts(block_size))
    return _shuffle_to_tiles(_tile_outliers(flagged, block_counts), features)


def to_single_tiles(members: DataFrame) -> DataFrame:
    """Partition buckets known to be small into one tile each, keeping all columns."""
    return _shuffle_to_tiles(
        members.withColumns({"block": F.lit(0), "other": F.lit(0)}), None
    )


def iter_tiles(batches: Batches) -> Iterator[Tile]:
    """Yield the tiles in one partition of ``deal_tiles`` or ``to_single_tiles`` output."""
    pending = None
    for batch in batches:
        rows = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending is not None:
            rows = {name: np.concatenate([pending[name], rows[name]]) for name in rows}
        starts = find_run_starts(*(rows[name] for name in _TILE_KEYS))
        for start, stop in pairwise(starts):
            yield from _build_tile(_rows(rows, slice(start, stop)))
        pending = _rows(rows, slice(starts[-1], None))
    if pending is not None:
        yield from _build_tile(pending)


def find_verified_edges(
    members: DataFrame,
    match: MatchFunction,
    block_size: int,
    scratch: Scratch,
    features: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Return sparse edges ``a``, ``b`` with the same connectivity as all within-bucket matches.

    Each block is first compared with itself and with its bucket's pivots. The pivot that matches
    the most other pivots is the anchor, which is the same in every block. Only the outliers (items
    not connected to the anchor within their block) are then compared with the rest of the bucket.

    Shared arguments are as in ``deal_tiles``. If ``weight`` is given, ``block_size`` is the target
    total weight per block. The result reads from ``scratch``.
    """
    assigned = _assign_blocks(
        members, block_size, F.lit(1) if weight is None else weight
    )
    blocks = _shuffle_to_tiles(_with_pivots(assigned), features)
    block_results = scratch.save(
        map_batches(blocks, partial(_match_within_blocks, match), _BLOCK_RESULT_SCHEMA)
    )
    edges = block_results.select("a", "b")
    if not block_results.filter("stray").isEmpty():
        flagged = block_results.dropna(subset="bucket").withColumnRenamed("a", "item")
        block_counts = flagged.groupBy("bucket").agg(*_block_counts(block_size))
        tiles = _shuffle_to_tiles(_tile_outliers(flagged, block_counts), features)
        edges = edges.union(
            map_batches(tiles, partial(_match_tiles, match), "a long, b long")
        )
    return edges.filter(F.col("a") != F.col("b"))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("item"), num_blocks)


def _deduplicate_buckets(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate buckets of two or more items, keeping the lowest id among identical buckets."""
    buckets = members.groupBy("bucket").agg(
        *aggregates,
        F.min("item").alias("first"),
        F.max("item").alias("last"),
        F.bit_xor(F.xxhash64("item")).alias("content"),
    )
    multi_item = buckets.filter(F.col("first") != F.col("last"))
    deduplicated = multi_item.groupBy(*multi_item.drop("bucket").columns).agg(
        F.min("bucket").alias("bucket")
    )
    return deduplicated.drop("first", "last", "content")


def _assign_blocks(members: DataFrame, block_size: int, weight: Column) -> DataFrame:
    """Assign each member with a candidate pair to one ``block`` of its bucket's ``blocks``."""
    block_counts = _deduplicate_buckets(
        members, F.ceil(F.sum(weight) / block_size).alias("blocks")
    )
    # Spark estimates both sides from the items, ignoring the key fan-out, and would broadcast one.
    return skew_join(members.hint("merge"), block_counts, "bucket").select(
        "bucket",
        "item",
        weight.cast("double").alias("weight"),
        "blocks",
        _hash_to_block(F.col("blocks")).alias("block"),
    )


def _with_pivots(assigned: DataFrame) -> DataFrame:
    """Make each block its own tile and replicate pivots to it from their original ``home``."""
    num_blocks = F.col("blocks")
    is_pivot = _hash_to_block(num_blocks * _ITEMS_PER_PIVOT) == 0
    target_blocks = F.when(is_pivot, _index_range(num_blocks)).otherwise(
        F.array("home")
    )
    flagged = assigned.withColumnRenamed("block", "home").withColumn("guest", is_pivot)
    return flagged.withColumn("block", F.explode(target_blocks)).withColumn(
        "other", F.col("block")
    )


def _block_counts(block_size: int) -> list[Column]:
    """Return aggregates counting the blocks for outliers (``loose``) and others (``anchored``)."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_size
        )

    is_outlier = F.col("stray")
    return [
        count_blocks(is_outlier).alias("loose"),
        count_blocks(~is_outlier).alias("anchored"),
    ]


def _tile_outliers(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Reassign blocks, outliers first, and generate the tiles with outliers on either side."""
    is_outlier = F.col("stray")
    outlier_blocks = F.col("loose")
    anchored_blocks = F.col("anchored")
    block = F.when(is_outlier, _hash_to_block(outlier_blocks)).otherwise(
        outlier_blocks + _hash_to_block(anchored_blocks)
    )
    other_blocks = _index_range(
        F.when(is_outlier, outlier_blocks + anchored_blocks).otherwise(outlier_blocks)
    )
    # Member rows are narrower, so Spark estimates that side as smaller and would broadcast it.
    return skew_join(
        members.hint("merge"), block_counts.filter(outlier_blocks > 0), "bucket"
    ).select(
        "bucket", "item", block.alias("block"), F.explode(other_blocks).alias("other")
    )


def _shuffle_to_tiles(assigned: DataFrame, features: DataFrame | None) -> DataFrame:
    """Shuffle each row to the tile identified by its ``block`` and ``other`` columns."""
    tiled = assigned.withColumns(
        {
            "left_block": F.least("block", "other"),
            "right_block": F.greatest("block", "other"),
        }
    ).drop("other")
    if features is not None:
        tiled = tiled.join(features, "item")
    return repartition_for_fanout(tiled, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )


def _match_tile(match: MatchFunction, tile: Tile) -> Edges:
    left, right = np.nonzero(tile.once(match(tile.left, tile.right)))
    return tile.left["item"][left], tile.right["item"][right]


def _match_tiles(match: MatchFunction, batches: Batches) -> Batches:
    return contract_edges(_match_tile(match, tile) for tile in iter_tiles(batches))


def _match_within_blocks(match: MatchFunction, batches: Batches) -> Batches:
    """Yield the edges within each block. Other columns are null unless the bucket is oversized."""
    for is_oversized, tiles in groupby(
        iter_tiles(batches), lambda tile: tile.left["blocks"][0] > 1
    ):
        if is_oversized:
            yield from (
                _match_oversized_bucket_block(match, tile.left) for tile in tiles
            )
            continue
        for edges in contract_edges(_match_tile(match, tile) for tile in tiles):
            extra_fields = {
                "bucket": pa.int64(),
                "weight": pa.float64(),
                "stray": pa.bool_(),
            }
            nulls = {
                name: pa.nulls(len(edges), dtype)
                for name, dtype in extra_fields.items()
            }
            yield pa.record_batch({"a": edges["a"], "b": edges["b"], **nulls})


def _match_oversized_bucket_block(match: MatchFunction, block: Block) -> pa.RecordBatch:
    """Link each item to its component's lowest id, flagging outliers in their original block."""
    items = block["item"]
    pivots = np.flatnonzero(block["guest"])
    matches = match(block, block) | np.eye(len(items), dtype=bool)
    left, right = np.nonzero(np.triu(matches))
    sorted_items, roots = to_star_edges(items[left], items[right])
    roots = roots[np.searchsorted(sorted_items, items)]
    is_outlier = np.ones(len(items), bool)
    if len(pivots):
        degrees = matches[np.ix_(pivots, pivots)].sum(axis=1)
        anchor = pivots[np.lexsort((items[pivots], -degrees))[0]]
        is_outlier = roots != roots[anchor]
    is_replica = block["home"] != block["block"]
    metadata = {
        "bucket": block["bucket"],
        "weight": block["weight"],
        "stray": is_outlier,
    }
    masked_metadata = {
        name: pa.array(values, mask=is_replica) for name, values in metadata.items()
    }
    return pa.record_batch({"a": items, "b": roots, **masked_metadata})


def _rows(columns: Block, row_slice: slice) -> Block:
    return {name: values[row_slice] for name, values in columns.items()}


def _build_tile(rows: Block) -> Iterator[Tile]:
    """Yield the tile for these rows, or nothing if either block is empty."""
    bucket, left_block, right_block = (rows[name][0] for name in _TILE_KEYS)
    if left_block == right_block:
        yield Tile(bucket, rows, rows)
    elif (
        0 < (split := np.searchsorted(rows["block"], right_block)) < len(rows["block"])
    ):
        yield Tile(bucket, _rows(rows, slice(split)), _rows(rows, slice(split, None)))
