"""Spark underestimates the size of exploded DataFrames, so they must not be broadcast."""

import re

import corpus_pipeline
from tests.llm.support import generate_words, table
from tests.support.costs import plans_written


def test_deduplication_does_not_broadcast_bucket_keys_or_windows(spark):
    docs = table(
        spark, [(key, " ".join(generate_words(key % 5, 120))) for key in range(10)]
    )
    with plans_written() as plans:
        deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert not re.search(r"BroadcastHashJoin \[bucket#", "".join(plans))
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(5))

    with plans_written() as plans:
        corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert re.findall(r"(\w+Join) \[bucket#\w+, window#", "".join(plans)) == [
        "SortMergeJoin"
    ]
