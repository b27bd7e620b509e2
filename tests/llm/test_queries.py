"""Test queries on the generated corpus using reference SQL, round trips and held-out labels."""

import hashlib

import duckdb
import numpy as np
import pytest

from lendlake.jobs import get_reference_sql
from lendlake.llm import queries
from tests.llm.support import records
from tests.support.compare import assert_same_rows
from tests.support.exports import read_rows


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    return {row["doc_id"]: row[column_name] for row in read_rows(data_dir, table_name)}


@pytest.mark.parametrize(
    "query",
    [queries.rule_verdicts, queries.embedding_duplicates, queries.archived_pages],
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    actual = query(spark, sample).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_language_accuracy_on_held_out_documents(spark, sample):
    labels = column(sample, "documents", "lang")
    held_out = records(queries.document_languages(spark, sample).filter("held_out"))
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) >= 0.97
    )


def test_quality_recall_per_class_on_held_out_documents(spark, sample):
    labels = column(sample, "labels", "quality")
    held_out = records(queries.quality_scores(spark, sample).filter("held_out"))
    for label in (0, 1):
        predictions = [
            row["predicted"] for row in held_out if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(np.array(predictions) == label) >= 0.95


def test_bpe_round_trip_is_lossless(spark, sample):
    texts = column(sample, "documents", "text")
    expected = [
        (key, hashlib.sha256(text.encode()).hexdigest()) for key, text in texts.items()
    ]
    actual = queries.bpe_round_trip(spark, sample)
    assert_same_rows(actual.select("doc_id", "decoded_sha256"), expected)


def test_detects_license_notices_without_false_positives(spark, sample):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            key,
            ",".join(name for name, notice in notices.items() if notice in text)
            or None,
        )
        for key, text in column(sample, "documents", "text").items()
    ]
    actual = queries.document_licenses(spark, sample)
    assert_same_rows(actual.select("doc_id", "licenses"), expected)
