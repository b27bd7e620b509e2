"""SimHash near-duplicate detection, using Golay-code bucket keys with no false negatives."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendlake.llm.batches import Batches, map_batches, map_texts
from lendlake.llm.components import propagate_component_min
from lendlake.llm.frames import Workspace, keep, temp_column_name
from lendlake.llm.golay import fuzzy_keys, key_families
from lendlake.llm.tiles import Block, find_verified_edges
from lendlake.operators.joins import skew_join, repartition_for_fanout
from lendlake.operators.ranking import top_per_group

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BLOCK_SIZE = 1024


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Words are delimited by ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle
    counts, and ties resolve to 0. A text shorter than ``shingle_words`` words forms a single
    shingle; null or blank text hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(data, shingle_words)
            for data in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return map_texts(text, fingerprint_batch, "long")


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (its cluster's minimum key).

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``.
    Blank texts are clustered like any others. Rows with a null key are assigned to a cluster but
    never supply its id; if all its keys are null, so is ``component_id``. Other columns are ignored.
    """
    fingerprint = simhash(F.col(text), shingle_words)
    fingerprints = keep(
        docs.select(F.col(key).alias("name"), fingerprint.alias("item"))
    )
    with Workspace(docs.sparkSession) as workspace:
        clusters = keep(_cluster_fingerprints(fingerprints, max_distance, workspace))
    # Force a sort-merge join: both sides grow with the corpus, and would take several times their
    # on-disk size if broadcast.
    clustered = skew_join(fingerprints.hint("merge"), clusters, "item")
    return clustered.select("name", "item", "lowest").toDF(
        key, "fingerprint", "component_id"
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, preserving all columns.

    The row with the lowest key is kept, with nulls ordered last. Ties are broken by row hash, and
    exact duplicates are reduced to one row. The text is shuffled once.
    """
    sort_key = F.struct(
        F.col(key).isNull().alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("content"),
    )
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = docs.select(
            sort_key.alias("name"), simhash(F.col(text), shingle_words).alias("item")
        )
        clusters = _cluster_fingerprints(
            workspace.save(fingerprints), max_distance, workspace
        )
        canonical_keys = keep(clusters.select("lowest").distinct())
    sort_key_col = temp_column_name()
    rank_col = temp_column_name()
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    unique_docs = top_per_group(
        docs.withColumn(sort_key_col, sort_key), [sort_key_col], [row_hash], 1, rank_col
    )
    deduplicated = unique_docs.join(
        canonical_keys.toDF(sort_key_col).hint("merge"), sort_key_col, "left_semi"
    )
    return deduplicated.drop(sort_key_col, rank_col)


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Label each distinct fingerprint (``item``) with its cluster's minimum name (``lowest``)."""
    vertices = workspace.save(
        fingerprints.groupBy("item").agg(F.min("name").alias("lowest"))
    )
    return propagate_component_min(
        vertices,
        find_near_duplicate_edges(vertices, max_distance, workspace),
        workspace,
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits.

    Expects distinct fingerprints in the ``item`` column.
    """
    families = key_families(max_distance)

    def emit_buckets(batches: Batches) -> Batches:
        for batch in batches:
            items = batch["item"].to_numpy()
            rows, buckets = fuzzy_keys(items.view(np.uint64), families)
            yield pa.record_batch([items[rows], buckets], names=["item", "bucket"])

    def is_within_distance(left: Block, right: Block) -> np.ndarray:
        differing_bits = left["item"][:, None] ^ right["item"]
        return np.bitwise_count(differing_bits.view(np.uint64)) <= max_distance

    items = repartition_for_fanout(fingerprints.select("item"), "item")
    bucket_members = map_batches(items, emit_buckets, "item long, bucket long")
    return find_verified_edges(
        bucket_members, is_within_distance, _BLOCK_SIZE, workspace
    )


def _fingerprint(data: bytes, shingle_words: int) -> bytes:
    words = data.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return np.packbits(bit_votes > 0).tobytes()
