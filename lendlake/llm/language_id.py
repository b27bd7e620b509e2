"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    offsets,
    sanitize_text,
    find_run_starts,
    iter_text_slices,
)
from lendlake.llm.frames import with_struct_fields
from lendlake.llm.text_arrays import map_characters

UNDETERMINED = "und"

# The model holds at most MAX_LANGUAGES * NUM_BUCKETS 4-byte values (64 MiB) for any corpus size.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
NUM_BUCKETS = 1 << _BUCKET_BITS

# 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with per-language log priors and n-gram bucket log probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict languages by multiplying the sparse n-gram count matrix by the log probabilities."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows, buckets, counts = ngram_counts(texts, self.max_order)
        if self.languages and len(rows):
            starts = find_run_starts(rows)
            log_likelihoods = np.column_stack(
                [
                    np.add.reduceat(log_probs[buckets] * counts, starts)
                    for log_probs in self.log_probabilities
                ]
            )
            # All n-gram orders cover the same characters, so average them into one observation.
            logits = log_likelihoods / self.max_order + self.log_priors
            labels[rows[starts]] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[rows[starts]] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(labels, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "lang_score"])


def fit_language_model(
    docs: DataFrame,
    max_order: int = 3,
    smoothing: float = 0.1,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Fit a model on all labelled rows, using n-grams of 1 to ``max_order`` characters.

    Counts are pre-aggregated per partition, so a dominant language causes no skew. Texts without
    letters are ignored, and duplicate rows are counted each time. Raises ``ValueError`` if there
    are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        F.col(language_col).cast("string").alias("language"), sanitize_text(text_col)
    )
    labelled = labelled.dropna(subset="language")
    if labelled.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_col} names more than {MAX_LANGUAGES} languages"
        )

    partial_counts = map_batches(
        labelled,
        lambda batches: _count_by_language(batches, max_order),
        "language string, bucket long, count double",
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    labels = totals["language"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    counts = np.zeros((len(languages), NUM_BUCKETS + 1))
    counts[labels.indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    counts = counts[np.argsort(np.array(languages, object))]

    smoothed = counts[:, :NUM_BUCKETS] + smoothing
    doc_counts = counts[:, NUM_BUCKETS]
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    # Ignore n-grams unseen in training; they would favour the language with the least text.
    log_probs[:, ~counts[:, :NUM_BUCKETS].any(axis=0)] = 0
    return LanguageModel(
        tuple(sorted(languages)),
        np.log(doc_counts / doc_counts.sum()),
        log_probs,
        max_order,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its probability as ``lang_score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Rows are scored independently, with no shuffle.
    Existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        F.col(text_col),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, lang_score double",
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "lang_score"])


def ngram_counts(
    texts: pa.Array, max_order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-bucket matrix as (row, bucket, count) arrays, sorted by row.

    Letters are lowercased, and each run of other characters collapses to a single word boundary.
    Texts without letters produce no entries.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = map_characters("".join(padded), _letter_code_point, np.uint32)
    starts = offsets(np.fromiter(map(len, padded), np.int64))[:-1]
    keep_mask = code_points != 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = np.logical_or.reduceat(keep_mask, starts)
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    code_points = code_points[keep_mask]
    rows = np.repeat(np.arange(len(padded), dtype=np.uint32) << _BUCKET_BITS, lengths)

    packed_keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(max_order):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        within_text = rows[: len(hashes)] == rows[shift:]
        packed_keys.append(
            (rows[shift:] | (hashes >> (32 - _BUCKET_BITS)))[within_text]
        )
    packed_keys = np.sort(np.concatenate(packed_keys))
    starts = find_run_starts(packed_keys)
    unique_keys = packed_keys[starts].astype(np.intp)
    counts = np.diff(starts, append=len(packed_keys)).astype(np.float64)
    return unique_keys >> _BUCKET_BITS, unique_keys % NUM_BUCKETS, counts


def _letter_code_point(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _count_by_language(batches: Batches, max_order: int) -> Batches:
    """Count a partition's n-grams by language and bucket. An extra final bucket counts documents."""
    totals = defaultdict(lambda: np.zeros(NUM_BUCKETS + 1))
    for batch in batches:
        languages, texts = batch.columns
        for chunk in iter_text_slices(texts):
            rows, buckets, counts = ngram_counts(texts[chunk], max_order)
            labels = languages[chunk].dictionary_encode()
            label_ids = labels.indices.to_numpy()[rows]
            for label_id, language in enumerate(labels.dictionary.to_pylist()):
                mask = label_ids == label_id
                totals[language][:NUM_BUCKETS] += np.bincount(
                    buckets[mask], counts[mask], NUM_BUCKETS
                )
                totals[language][NUM_BUCKETS] += len(find_run_starts(rows[mask]))
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets],
        ]
        yield pa.record_batch(columns, names=["language", "bucket", "count"])
