import random

import numpy as np
import pytest
import tiktoken

from lendlake.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    split_texts,
)
from lendlake.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    records,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# Groups digits in threes, so a chunk that starts mid-number stays misaligned until the number ends.
GROUPED_DIGITS_PATTERN = SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    ("pattern", "chunk", "overlap"),
    [
        (SPLIT_PATTERN, 32_768, 256),
        (SPLIT_PATTERN, 23, 20),
        (GROUPED_DIGITS_PATTERN, 30, 16),
    ],
    ids=["usual", "tiny chunks", "grouped digits"],
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, pattern, chunk, overlap
):
    rng = random.Random(1)
    parts = [*"sl'!7 \n\t😀é\U0001e6c0", "'ll", "'s", "  ", " the", "word", "1234567"]
    random_texts = ["".join(rng.choices(parts, k=size)) for size in range(300)]
    repetitive_texts = [
        f"a few words first {char * 99} and some words after it" for char in "x7 !"
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *repetitive_texts,
                " ".join(generate_words(1, 15_000)),
            ]
        )
    ]
    rows += [
        (None, random_texts[-1]),
        (None, random_texts[-1]),
        (None, random_texts[-2]),
        rows[3],
    ]

    test_vocab = Vocabulary(vocabulary.ranks, pattern)
    docs = with_conflicting_columns(table(spark, rows), "ids", "chunk")
    reference = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=test_vocab.ranks, special_tokens={}
    )
    expected = [
        (doc_id, as_bytes(ids), len(ids), (text or "").encode())
        for doc_id, text in rows
        for ids in [reference.encode_ordinary(text or "")]
    ]
    assert_same_rows(
        decode_ids(encode_texts(docs, test_vocab, chunk, overlap), test_vocab), expected
    )


def test_splits_long_text_into_bounded_chunks(spark):
    text = " ".join(generate_words(1, 3_000))
    docs = table(spark, [(1, text)], "name long, text string")
    result = split_texts(docs, SPLIT_PATTERN, 1000, 50)
    chunks = [row["text"] for row in records(result.orderBy("piece"))]
    assert "".join(chunks) == text
    assert max(map(len, chunks)) <= 1050


def test_encodes_very_long_whitespace_run(vocabulary):
    test_vocab = Vocabulary(vocabulary.ranks)
    assert test_vocab.encode(" " * 1_100_000 + "a") == test_vocab.encode(
        " "
    ) * 1_099_999 + test_vocab.encode(" a")


def test_decoding_returns_raw_bytes_or_null(spark, vocabulary):
    partial_char_ids = as_bytes([vocabulary.ranks[b"\xc3"]])
    expected = [(partial_char_ids, b"\xc3"), (b"", b""), (None, None)]
    expected += [(b"\0\0\0", None), (as_bytes([0, 2**31]), None)]
    df = table(
        spark, [(ids, "extra") for ids, _ in expected], "ids binary, decoded string"
    )
    assert_same_rows(decode_ids(df, vocabulary), expected)


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert decode_ids(encode_texts(table(spark, []), vocabulary), vocabulary).isEmpty()
