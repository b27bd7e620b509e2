import random
import re
from collections import Counter

import pytest

from lendlake.llm.quality_rules import COUNT_COLUMNS, Rule, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    records,
    table,
    with_conflicting_columns,
    words_of,
)


def reference_text_stats(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a ", "#\n", "\r\n"], k=n)) for n in range(150)
    ]
    words = generate_words(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        " ".join(words + words[500:530]),
    ]
    for row in records(apply_quality_rules(table(spark, enumerate(texts)))):
        assert row.items() >= reference_text_stats(row["text"]).items()


def test_default_rules_flag_expected_violations(spark):
    words = generate_words(2, 80)
    lines = [" ".join(words[i : i + 8]) for i in range(0, 80, 8)]
    expected_by_text = {
        "\n".join(lines): [],
        " ".join(words[:20]): [],
        " ".join(words[:19]): ["length"],
        " ".join(word * 4 if len(word) > 3 else word for word in words): [
            "word_length"
        ],
        " ".join(words) + " #########": ["symbols"],
        " ".join(word for word in words if len(word) > 3): ["stop_words"],
        " ".join(words + words[:20]): ["repeated_words"],
        "\nMenu\n".join(lines): ["repeated_lines"],
        "\n".join(f" • {line}" for line in lines): ["bullet_lines"],
        "... \n".join(lines): ["ellipsis_lines"],
        None: ["length"],
    }
    for row in records(apply_quality_rules(table(spark, enumerate(expected_by_text)))):
        assert row["failed_rules"] == expected_by_text[row["text"]]
        assert row["kept"] == (not row["failed_rules"])


def test_custom_rule_bounds_are_inclusive(spark):
    docs = table(spark, [(1, "a b # c"), (2, "a # #")])
    rules = [Rule("hashes", "n_symbols", "n_words", at_most=0.25)]
    assert [row["kept"] for row in records(apply_quality_rules(docs, rules))] == [
        True,
        False,
    ]
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels")


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, "a b")] * 2), "n_words", "kept", "words"
    )
    first, second = records(apply_quality_rules(docs))
    assert first == second
    assert (first["n_words"], first["kept"], first["words"]) == (2, False, "extra")
    empty_df = apply_quality_rules(table(spark, []))
    assert empty_df.isEmpty()
    assert empty_df.columns == [
        "doc_id",
        "text",
        *COUNT_COLUMNS,
        "failed_rules",
        "kept",
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark, sample, capsys):
    apply_quality_rules(spark.read.parquet(f"{sample}/documents.parquet")).explain()
    assert not re.search("Exchange|Python|Arrow|Generate", capsys.readouterr().out)
