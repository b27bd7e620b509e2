"""Remove passages that are duplicated across documents, using MinHash LSH.

1. Compute LSH bucket keys for every passage and shuffle only those keys.
2. Join colliding keys back to their documents and extract only the candidate passages.
3. Deduplicate identical passages, then verify each bucket's remaining candidates exactly:
   paragraphs by Jaccard similarity, grouped into connected components, and windows by equality.
4. Keep each component in its first document and remove it from the others.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    Batches,
    make_arrow_udf,
    to_list_array,
    map_batches,
    sanitize_text,
    concat_ranges,
    iter_text_slices,
)
from lendlake.llm.components import propagate_component_min
from lendlake.llm.frames import Workspace, keep, temp_column_name
from lendlake.llm.passages import MatchConfig, TextSlice
from lendlake.llm.tiles import Block, find_verified_edges
from lendlake.operators.joins import semi_join as having
from lendlake.operators.joins import skew_join

# Maximum paragraphs per block; fewer fit if they exceed _TYPICAL_SHINGLE_COUNT shingles.
_BLOCK_SIZE = 1024
_TYPICAL_SHINGLE_COUNT = 512
_SHINGLES_PER_BATCH = 2048

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_PASSAGE_SCHEMA = (
    "doc long, content long, start long, stop long, item long, is_paragraph boolean,"
    " buckets array<long>, runs array<long>"
)
_SPANS_DDL = "array<struct<start: long, stop: long>>"
_EDIT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "words": pa.int64(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    config: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages that also appear in a document with a lower key, preserving all rows.

    Adds ``n_removed_words`` and ``removed_spans``, the ``start`` and ``stop`` character offsets of
    each removal in the original text. Each removal includes the whitespace on one side, preserving
    line breaks where possible. Matching ignores differences in whitespace and ASCII case.

    Duplicates within a document are kept, and rows sharing a key count as one document. Rows with
    a null key, null text or too few words pass through unchanged; a fully duplicated text becomes
    blank. Existing columns with an output name are overwritten.
    """
    key_exprs = [F.col(key).cast("long"), F.xxhash64(text)]
    texts = (
        docs.select(*key_exprs, sanitize_text(text))
        .toDF("doc", "content", "text")
        .dropna()
    )
    with Workspace(docs.sparkSession) as workspace:
        passages = workspace.save(_find_candidate_passages(texts, config, workspace))
        removals = keep(_find_removal_ranges(passages, config, workspace))

    *keys, spans_col, edit_col = (temp_column_name() for _ in range(4))
    joined = skew_join(
        docs.withColumns(dict(zip(keys, key_exprs))),
        removals.toDF(*keys, spans_col),
        keys,
        "left",
    )
    remove_udf = make_arrow_udf(
        _remove_spans_batch, f"text string, spans {_SPANS_DDL}, words long"
    )
    joined = joined.withColumn(
        edit_col,
        remove_udf(
            F.when(F.col(spans_col).isNotNull(), sanitize_text(text)), spans_col
        ),
    )
    output_columns = {
        text: F.coalesce(F.col(edit_col)["text"], text),
        "n_removed_words": F.zeroifnull(F.col(edit_col)["words"]),
        "removed_spans": F.coalesce(
            F.col(edit_col)["spans"], F.array().cast(_SPANS_DDL)
        ),
    }
    return joined.withColumns(output_columns).drop(*keys, spans_col, edit_col)


def _find_candidate_passages(
    texts: DataFrame, config: MatchConfig, workspace: Workspace
) -> DataFrame:
    """Return passages that share an LSH bucket, with the hashes needed to verify them."""
    with Workspace(texts.sparkSession) as temp_workspace:
        bucket_keys = map_batches(
            texts.drop("content"),
            lambda batches: _emit_lsh_buckets(batches, config),
            "doc long, bucket long",
        )
        bucket_keys = temp_workspace.save(bucket_keys)
        shared_buckets = (
            bucket_keys.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        by_doc = having(bucket_keys, shared_buckets, "bucket").groupBy("doc")
        collisions = workspace.save(
            by_doc.agg(F.collect_set("bucket").alias("buckets"))
        )
    candidate_docs = skew_join(texts, collisions, "doc")
    return map_batches(
        candidate_docs,
        lambda batches: _extract_candidates(batches, config),
        _PASSAGE_SCHEMA,
    )


def _iter_passage_slices(
    batches: Batches, config: MatchConfig
) -> Iterator[tuple[pa.RecordBatch, TextSlice]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice], TextSlice(batch["text"][row_slice], config)


def _emit_lsh_buckets(batches: Batches, config: MatchConfig) -> Batches:
    for batch, text_slice in _iter_passage_slices(batches, config):
        for passages in text_slice.passages:
            row_indices = np.repeat(
                text_slice.owners[passages.starts], passages.buckets.shape[1]
            )
            columns = [batch["doc"].take(row_indices), passages.buckets.ravel()]
            yield pa.record_batch(columns, names=["doc", "bucket"])


def _extract_candidates(batches: Batches, config: MatchConfig) -> Batches:
    for batch, text_slice in _iter_passage_slices(batches, config):
        shared_buckets = batch["buckets"].flatten().to_numpy()
        for passages in text_slice.passages:
            collides = np.isin(passages.buckets, shared_buckets)
            is_candidate = collides.any(axis=1)
            starts = passages.starts[is_candidate]
            stops = passages.stops[is_candidate]
            row_indices = text_slice.owners[starts]
            ngram_size = passages.run_words
            doc_offsets = text_slice.words.text_bounds[row_indices]
            ngram_hashes = text_slice.runs.windows(ngram_size)[
                concat_ranges(starts, stops - ngram_size + 1)
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_indices),
                    "content": batch["content"].take(row_indices),
                    "start": starts - doc_offsets,
                    "stop": stops - doc_offsets,
                    "item": text_slice.runs.spans(starts, stops).view(np.int64),
                    "is_paragraph": np.full(len(starts), passages.is_paragraph),
                    "buckets": to_list_array(
                        passages.buckets[collides], collides.sum(axis=1)[is_candidate]
                    ),
                    "runs": to_list_array(
                        ngram_hashes.view(np.int64), stops - starts - ngram_size + 1
                    ),
                }
            )


def _find_removal_ranges(
    passages: DataFrame, config: MatchConfig, workspace: Workspace
) -> DataFrame:
    """Return the word ranges to remove per ``doc`` and ``content``. Ranges may overlap."""
    unique_passages = workspace.save(
        passages.groupBy("is_paragraph", "item").agg(
            F.min("doc").alias("lowest"),
            F.first("buckets").alias("buckets"),
            F.first("runs").alias("runs"),
        )
    )
    paragraph_owners = _find_paragraph_owners(
        unique_passages.filter("is_paragraph"), config.similarity, workspace
    )
    span_owners = _find_span_owners(
        unique_passages.filter("NOT is_paragraph"), config.min_words
    )
    owners = paragraph_owners.unionByName(span_owners, allowMissingColumns=True)

    start = F.col("start")
    is_duplicate = F.col("doc") > F.col("lowest")
    span = F.struct(
        F.when(is_duplicate, start)
        .otherwise(start + F.col("late_start"))
        .alias("start"),
        F.when(is_duplicate, F.col("stop"))
        .otherwise(start + F.col("late_stop"))
        .alias("stop"),
    )
    with_owners = skew_join(
        passages.drop("buckets", "runs"), owners, ["is_paragraph", "item"]
    )
    duplicates = with_owners.filter(is_duplicate | F.col("late_start").isNotNull())
    return duplicates.groupBy("doc", "content").agg(F.collect_set(span).alias("spans"))


def _find_paragraph_owners(
    paragraphs: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Label each paragraph with the minimum document id (``lowest``) in its connected component."""

    def is_similar(left: Block, right: Block) -> np.ndarray:
        return pairwise_jaccard(left["runs"], right["runs"]) >= threshold

    weight = F.greatest(F.lit(1), F.size("runs") / _TYPICAL_SHINGLE_COUNT).alias(
        "weight"
    )
    bucket_members = paragraphs.select(
        "item", weight, F.explode("buckets").alias("bucket")
    )
    shingles = paragraphs.select("item", F.array_distinct("runs").alias("runs"))
    edges = find_verified_edges(
        bucket_members, is_similar, _BLOCK_SIZE, workspace, shingles, F.col("weight")
    )
    return propagate_component_min(paragraphs.drop("buckets", "runs"), edges, workspace)


def _find_span_owners(window_spans: DataFrame, window_words: int) -> DataFrame:
    """Return each span's ``lowest`` document id and any word range found in an earlier document."""
    bucketed = window_spans.withColumn("bucket", F.col("buckets")[0])
    shared_buckets = bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    windows = having(bucketed, shared_buckets, "bucket").select(
        "item", "lowest", "bucket", F.posexplode("runs").alias("offset", "window")
    )
    first_docs = windows.groupBy("bucket", "window").agg(F.min("lowest").alias("first"))
    # Force a sort-merge join: Spark estimates both sides from the spans, not the exploded windows,
    # and would otherwise broadcast one.
    with_first_doc = skew_join(windows.hint("merge"), first_docs, ["bucket", "window"])
    duplicate_windows = with_first_doc.filter(F.col("lowest") > F.col("first"))
    duplicate_ranges = duplicate_windows.groupBy("item").agg(
        F.min("offset").alias("late_start"),
        (F.max("offset") + window_words).alias("late_stop"),
    )
    return window_spans.drop("buckets", "runs").join(duplicate_ranges, "item", "left")


def pairwise_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact Jaccard similarity for every left/right pair of sets, each given as an array."""
    sets = left if left is right else np.concatenate([left, right])
    sizes = np.fromiter(map(len, sets), np.int64)
    _, value_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Only repeated values can be in an intersection. They form the columns of an incidence matrix.
    is_repeated = counts[value_ids] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_repeated]
    columns = (np.cumsum(counts > 1) - 1)[value_ids[is_repeated]]
    intersections = np.zeros((len(left), len(right)))
    width = np.count_nonzero(counts > 1)
    for start in range(0, width, _SHINGLES_PER_BATCH):
        in_batch = (start <= columns) & (columns < start + _SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_BATCH, width - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence[: len(left)] @ incidence[-len(right) :].T
    if left is right:
        np.fill_diagonal(intersections, sizes)
    return intersections / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersections
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    edits = (
        (
            _remove_spans(text.as_py(), word_ranges.values)
            if word_ranges.is_valid
            else None
        )
        for text, word_ranges in zip(texts, spans)
    )
    return pa.array(edits, _EDIT_TYPE)


def _remove_spans(text: str, word_ranges: pa.StructArray) -> dict:
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    coverage_deltas = np.zeros(len(word_spans) + 2, np.int64)
    starts, stops = (column.to_numpy() + 1 for column in word_ranges.flatten())
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, stops, -1)
    is_removed = np.cumsum(coverage_deltas) > 0

    spans, segments, position = [], [], 0
    for start_word, stop_word in (
        np.flatnonzero(np.diff(is_removed)).reshape(-1, 2).tolist()
    ):
        start = word_spans[start_word][0]
        stop = word_spans[stop_word - 1][1]
        next_start = (
            word_spans[stop_word][0] if stop_word < len(word_spans) else len(text)
        )
        if start_word > 0 and (
            stop_word == len(word_spans) or "\n" in text[stop:next_start]
        ):
            start = word_spans[start_word - 1][1]
        else:
            stop = next_start
        spans.append({"start": start, "stop": stop})
        segments.append(text[position:start])
        position = stop
    return {
        "text": "".join([*segments, text[position:]]),
        "spans": spans,
        "words": is_removed.sum(),
    }
