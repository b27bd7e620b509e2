import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendlake.errors import SourceChangedError
from lendlake.llm.queries import build_packing_plan, build_training_sequences
from lendlake.llm.run_folder import RunFolder
from lendlake.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    records,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)

CLEAN_TEXTS = {
    doc_id: " ".join(generate_words(doc_id, 150 + doc_id)) for doc_id in range(60)
}
PASSAGE = " ".join(generate_words(7, 150)[41:103])
# Synthetic junk, a near-duplicate of document 3, and a text containing a passage from document 7.
JUNK_TEXTS = {
    doc_id: " ".join(f"{word.upper()}###" for word in generate_words(doc_id, 99))
    for doc_id in range(60, 80)
}
PASSAGE_PREFIX = " ".join(generate_words(81, 120))
TEXTS = {
    **CLEAN_TEXTS,
    **JUNK_TEXTS,
    80: CLEAN_TEXTS[3].replace(" ", "  "),
    81: f"{PASSAGE_PREFIX} {PASSAGE}",
}


def documents(spark, texts):
    return table(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in texts],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS.items()).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in (*CLEAN_TEXTS, *JUNK_TEXTS)
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_packs_exactly_the_clean_text(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in {**CLEAN_TEXTS, 81: PASSAGE_PREFIX}.items()
        for ids in [[*tokenizer.encode(text, add_special_tokens=False).ids, 0]]
    ]
    packed = corpus_pipeline.run(spark, corpus)
    assert_same_rows(packed.select("doc_id", "length", "ids_crc32"), expected)


def token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return sorted([*encoding.ids, 0] for encoding in encodings)


def unpack_sequences(sequences) -> list[list[int]]:
    return sorted(
        segment.tolist()
        for row in records(sequences)
        for segment in np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
    )


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, corpus, output, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_corpus(spark, corpus, output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    counts = corpus_pipeline.build_corpus(spark, corpus, output)
    assert list(counts.values())[:-1] == [82, 62, 62, 61, 61, 61]
    sequences = spark.read.parquet(f"{output}/sequences")
    assert unpack_sequences(sequences) == token_ids(
        [*CLEAN_TEXTS.values(), PASSAGE_PREFIX]
    )


def test_sequence_builder_handles_edge_cases_and_rejects_changed_documents(spark):
    texts = [
        (1, "twice"),
        (1, "twice"),
        (1, "same key"),
        (None, "no key"),
        (2, None),
        (3, ""),
    ]
    docs = documents(spark, texts)
    plan = build_packing_plan(docs)
    assert unpack_sequences(build_training_sequences(docs, plan)) == token_ids(
        text for _, text in texts
    )
    with pytest.raises(Exception, match="Document 1 does not match"):
        build_training_sequences(documents(spark, texts[2:]), plan).collect()


def test_run_folder_discards_partial_writes_and_rejects_changed_sources(
    spark, tmp_path, output
):
    source = str(tmp_path / "numbers")
    spark.range(3).write.parquet(source)
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        RunFolder(spark, output, [source]).table("ids", lambda: failing_df)
    assert (
        RunFolder(spark, output, [source])
        .table("ids", lambda: spark.range(0))
        .isEmpty()
    )
    spark.range(1).write.mode("append").parquet(source)
    with pytest.raises(SourceChangedError):
        RunFolder(spark, output, [source])


@pytest.mark.parametrize(
    ("stage", "stay", "go"),
    [
        ("quality_classifier", [7, 7, 81], [60]),
        ("language_id", [7, 7, 60, 81, 103], [100, 101, 102, 104]),
        ("simhash_near_dedup", [7, 60, 81, 100, 103], [101, 102]),
        ("substring_dedup", [7, 7, 60, 81, 100, 101, 102], [82]),
    ],
)
def test_stage_filters_edge_case_rows_and_preserves_columns(
    spark, corpus, stage, stay, go
):
    texts = [(doc_id, TEXTS[doc_id]) for doc_id in (7, 7, 60, 81)]
    texts += [
        (82, PASSAGE),
        (None, " ".join(generate_words(83, 50_000))),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "quality_score", "lang_pred", "n_removed_words"
    )
    result = STAGES[stage](spark, docs, corpus)
    assert result.dtypes == docs.dtypes
    rows = records(result)
    assert sorted(row["doc_id"] for row in rows if row["doc_id"] in stay + go) == stay
    for row in rows:
        assert row["n_chars"] == len(row["text"] or "")
        assert (
            row["quality_score"]
            == row["lang_pred"]
            == row["n_removed_words"]
            == "extra"
        )


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, corpus, stage):
    assert STAGES[stage](spark, documents(spark, []), corpus).isEmpty()
