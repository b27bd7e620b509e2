"""From raw documents to packed training sequences.

    python corpus_pipeline.py <input directory> <output directory>

Each stage takes the Spark session, the previous stage's output, and the directory of tables used
to train its model. Every stage except the last preserves the input columns.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import build_session
from lendlake.llm import queries
from lendlake.llm.frames import Workspace, keep, temp_column_name
from lendlake.llm.language_id import UNDETERMINED, identify_languages
from lendlake.llm.quality_classifier import score_quality
from lendlake.llm.run_folder import RunFolder
from lendlake.llm.simhash_dedup import drop_simhash_duplicates
from lendlake.llm.substring_dedup import remove_repeated_passages

MIN_LANGUAGE_SCORE = 0.5


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the minimum quality score. Null text is scored as empty."""
    scored_df = score_quality(
        _nest_row(docs), queries.train_quality_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("quality_score") >= queries.MIN_QUALITY_SCORE).select(
        "row.*"
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language is at least as likely as all others combined.

    Documents whose text is null or contains no letters are dropped.
    """
    predictions_df = identify_languages(
        _nest_row(docs), queries.train_language_model(spark, sf_dir)
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_known).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the lowest id in each cluster."""
    return drop_simhash_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents this leaves blank.

    ``n_chars`` is updated to match the new text. Rows with nothing removed are left unchanged.
    """
    is_unchanged = F.col("n_removed_words") == 0
    cleaned_df = remove_repeated_passages(_nest_row(docs)).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    new_text_col = temp_column_name()
    df = cleaned_df.select(
        "row.*", F.when(~is_unchanged, F.col("text")).alias(new_text_col)
    )
    updates = {"text": F.coalesce(new_text_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(new_text_col), "n_chars")
    return df.withColumns(updates).drop(new_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence. Null text is packed as empty."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with Workspace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return keep(packing_stage(spark, docs, sf_dir))


def build_corpus(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each stage's result and the training ``sequences`` to ``output``; return row counts.

    An interrupted run resumes after the last completed table. An ``output`` that was started
    from different documents or labels is rejected.
    """
    source_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    run_folder = RunFolder(spark, output, source_paths)
    df = queries.read_table(spark, sf_dir, "documents")
    tables = {"documents": df}
    for name, stage in STAGES:
        df = tables[name] = run_folder.table(name, partial(stage, spark, df, sf_dir))
    *_, cleaned_df, plan_df = tables.values()
    tables["sequences"] = run_folder.table(
        "sequences", lambda: queries.build_training_sequences(cleaned_df, plan_df)
    )
    return {name: table.count() for name, table in tables.items()}


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting all columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for each stage's result and the sequences"
    )
    options = parser.parse_args()
    for name, count in build_corpus(
        build_session(), options.source, options.output
    ).items():
        print(f"{name}: {count:,} rows")
