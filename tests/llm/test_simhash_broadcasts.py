"""Check that SimHash deduplication avoids broadcast joins.

Each fingerprint expands to about 48 keys, which Spark's size estimate does not account for.
"""

import re
from itertools import pairwise

from lendlake.llm.components import propagate_component_min
from lendlake.llm.frames import Workspace, keep
from lendlake.llm.simhash_dedup import drop_simhash_duplicates, cluster_by_simhash
from lendlake.llm.tiles import find_verified_edges
from tests.llm.support import reference_components, generate_words, table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.costs import plans_written


def test_fingerprint_bucket_join_uses_sort_merge(spark):
    docs = table(
        spark, [(key, " ".join(generate_words(key % 5, 120))) for key in range(10)]
    )
    with plans_written() as plans:
        clusters = cluster_by_simhash(docs)
    assert re.findall(r"(\w+Join) \[bucket#", "".join(plans)) == ["SortMergeJoin"]
    assert_same_rows(
        clusters.drop("fingerprint"), [(key, key % 5) for key in range(10)]
    )


def broadcast_keys(plans: list[str]) -> list[str]:
    return re.findall(r"Broadcast\w+Join \[?(\w+)", "".join(plans))


def test_document_cluster_join_does_not_broadcast(spark):
    docs = table(
        spark, [(key, " ".join(generate_words(key % 5, 120))) for key in range(10)]
    )
    with plans_written() as plans:
        clusters = keep(cluster_by_simhash(docs))
        deduplicated = keep(drop_simhash_duplicates(docs))
    assert broadcast_keys(plans) == []
    assert_same_rows(
        clusters.drop("fingerprint"), [(key, key % 5) for key in range(10)]
    )
    assert_same_rows(deduplicated, docs.filter("doc_id < 5"))


def test_skewed_bucket_size_join_does_not_broadcast(spark):
    def is_same_group(left, right):
        return left["item"][:, None] // 10 == right["item"] // 10

    items = range(40)
    members = table(spark, [(1, item) for item in items], "bucket long, item long")
    with Workspace(spark) as workspace, plans_written() as plans:
        edges = collect_rows(
            workspace.save(find_verified_edges(members, is_same_group, 8, workspace))
        )
    assert "Join [bucket#" in plans[-1]
    assert broadcast_keys(plans) == []
    assert reference_components(items, edges) == {
        item: item // 10 * 10 for item in items
    }


def test_iterative_connected_components_do_not_broadcast(scattered):
    items = range(12)
    vertices = table(scattered, zip(items, items), "item long, lowest long")
    edges = table(scattered, pairwise(items), "a long, b long")
    with Workspace(scattered) as workspace, plans_written() as plans:
        actual = collect_rows(
            workspace.save(propagate_component_min(vertices, edges, workspace))
        )
    assert "Join [a#" in "".join(plans)
    assert broadcast_keys(plans) == []
    assert dict(actual) == dict.fromkeys(items, 0)
