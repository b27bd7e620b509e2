import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlake.llm.packing import assemble_sequences, pack_best_fit
from lendlake.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    records,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

PIECE_SCHEMA = "doc_id long, length long"


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequence_lengths(rows: list[dict], capacity: int) -> list[list[int]]:
    """Assert that pieces are contiguous and within capacity; return their lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return sorted(map(sorted, sequences.values()))


def test_packs_by_best_fit_and_breaks_ties_by_rank(spark):
    pieces = table(spark, enumerate([30, 60, 70, 30, 65, 40, 100]), PIECE_SCHEMA)
    packed = records(pack_best_fit(pieces, 100))
    assert validate_sequence_lengths(packed, 100) == [
        [30, 65],
        [30, 70],
        [40, 60],
        [100],
    ]
    sequence_by_doc = {row["doc_id"]: row["sequence_id"] for row in packed}
    assert sequence_by_doc[0] == sequence_by_doc[2]


@pytest.mark.parametrize("common", [1, 90])
def test_packing_efficiency_matches_sequential_best_fit_decreasing(scattered, common):
    rng = random.Random(common)
    lengths = [int(rng.lognormvariate(4, 1)) % 256 + 1 for _ in range(2000)] + [
        common
    ] * 1000
    packed = records(
        pack_best_fit(table(scattered, enumerate(lengths), PIECE_SCHEMA), 256)
    )
    assert_same_rows(
        [(row["doc_id"], row["length"]) for row in packed], enumerate(lengths)
    )
    assert len(validate_sequence_lengths(packed, 256)) <= 1.005 * best_fit_decreasing(
        lengths, 256
    )


def test_handles_invalid_lengths_duplicate_rows_and_extra_columns(spark):
    rows = [(1, None), (2, 0), (3, 11), (None, 5), (None, 5)]
    packed = records(
        pack_best_fit(
            with_conflicting_columns(table(spark, rows, PIECE_SCHEMA), "offset"), 10
        )
    )
    actual = [
        (row["doc_id"], row["sequence_id"], row["offset"], row["size"])
        for row in packed
    ]
    unassigned = [(key, None, None, "extra") for key in (1, 2, 3)]
    assert_same_rows(
        actual, [*unassigned, (None, 0, 0, "extra"), (None, 0, 5, "extra")]
    )
    assert pack_best_fit(table(spark, [], PIECE_SCHEMA), 10).isEmpty()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    fragments = [*"aAsStéÉßÿÞ×'.,!-7 \ń Σ", "'s", "'ll", "  "]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                "a " * 63,
                "a " * 64,
                " ".join(generate_words(1, 20_000)),
            ]
        )
    ]
    rows += [(None, "twice")] * 2
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        (key, start // 64, start, len(piece), np.array(piece, "<u4").tobytes())
        for key, text in rows
        for ids in [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]]
        for start in range(0, len(ids), 64)
        for piece in [ids[start : start + 64]]
    ]
    docs = with_conflicting_columns(table(spark, rows), "piece", "ids")
    assert_same_rows(
        tokenize_into_pieces(docs, resolve_tokenizer_path(name), 64, end_id=0), expected
    )


def test_assembles_sequences_in_offset_order(spark):
    rows = [(0, 2, b"cccc"), (0, 0, b"aaaabbbb"), (1, 0, b"dddd"), (None, None, b"")]
    packed = table(spark, rows, "sequence_id long, offset long, ids binary")
    assert_same_rows(
        assemble_sequences(packed), [(0, b"aaaabbbbcccc", [0, 2]), (1, b"dddd", [0])]
    )
