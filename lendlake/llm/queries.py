"""Queries that run each corpus operator over a full table with production settings.

``folder`` holds the tables as ``<name>.parquet``: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url, html). Large outputs such as token ids are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from lendlake.llm.embedding_dedup import cluster_embeddings
from lendlake.llm.frames import keep
from lendlake.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from lendlake.llm.license_scan import scan_licenses
from lendlake.llm.packing import assemble_sequences, pack_best_fit
from lendlake.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from lendlake.llm.quality_rules import apply_quality_rules
from lendlake.llm.simhash_dedup import cluster_by_simhash
from lendlake.llm.substring_dedup import remove_repeated_passages
from lendlake.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from lendlake.llm.warc import read_archive, write_archive
from lendlake.operators.joins import skew_join
from lendlake.sources.scratch import make_scratch_path

MIN_QUALITY_SCORE = 0.7
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set; false if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Train the language identification model on all documents outside the holdout set."""
    return fit_language_model(
        read_table(spark, folder, "documents").filter(~held_out())
    )


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on the labelled documents outside the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a sequence and offset, replacing token ids with their CRC-32."""
    pieces = (
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_best_fit(pieces, SEQUENCE_TOKENS)


def build_training_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble each sequence's token ids and offsets from the output of ``build_packing_plan``.

    The query fails if a piece in the plan no longer matches the tokenized documents.
    """
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("name")
    pieces = _tokenize_documents(docs, tokenizer_dir).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    unique_pieces = pieces.select(join_key, "ids").dropDuplicates(["name"])
    joined = plan.select(join_key, "sequence_id", "offset").join(
        unique_pieces, "name", "left"
    )
    mismatch_error = F.raise_error(
        F.format_string("Document %s does not match the plan", "name.doc_id")
    )
    return assemble_sequences(
        joined.withColumn("ids", F.coalesce("ids", mismatch_error))
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules.

    ``base_failed`` flags texts that are rejected regardless of the rule set: those under 20 words,
    and those with over 30% of their words in repeated n-grams.
    """
    word_count = F.col("n_words")
    base_failed = (word_count < 20) | (100 * F.col("n_repeat_words") > 30 * word_count)
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and probability; ``und`` if it has no letters."""
    docs = identify_languages(
        read_table(spark, folder, "documents"), train_language_model(spark, folder)
    )
    score = F.col("lang_score").alias("score")
    return docs.select("doc_id", held_out().alias("held_out"), "lang_pred", score)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95), cluster and keep flag."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and cluster, matching at Hamming distance <= 3."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its position in a 2048-token training sequence."""
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizer_dir)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each record's metadata.

    Revisit records report the payload size and ``page_id`` of the response they refer to. If
    ``output`` is omitted, the archive is written to a new directory under ``spark.checkpoint.dir``.
    """
    archive_path = output or make_scratch_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive_path)
    pages = read_archive(spark, archive_path).filter(F.col("record_type") != "warcinfo")
    payload_size = F.length("payload").cast("long")
    records = keep(
        pages.withColumn("size", payload_size).drop("payload", "url", "date")
    )
    responses = records.filter(F.col("record_type") == "response")
    targets = responses.select("record_id", "page_id", "size").toDF(
        "refers_to", "target", "size"
    )
    revisits = records.filter(F.col("record_type") == "revisit").drop("size")
    resolved = skew_join(revisits, targets, "refers_to", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        F.col("size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("target").alias("refers_to"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, strictest terms and top match score; null if none match."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select(
        "doc_id",
        F.nullif(F.array_join("licenses", ","), F.lit("")).alias("licenses"),
        "license_terms",
        F.array_max("license_matches.score").alias("score"),
        F.size("license_matches").alias("n_matches"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and ``predicted`` label (1 if the score is >= 0.7)."""
    scored = score_quality(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    score = F.col("quality_score")
    predicted = (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), predicted
    )


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_words", "removed_spans")
