"""Byte-level BPE tokenization from a ranks file, with long texts encoded in parallel.

A long text is split into overlapping chunks, and each is pre-tokenized independently, so its first
boundaries may be wrong. The split pattern only looks ahead, so once two adjacent chunks share a
boundary, all later boundaries match too. Splitting at these shared boundaries (the ``seam`` column)
yields pieces that encode to exactly the same token ids as the full text. Ids are stored as
``binary``: little-endian unsigned 32-bit integers.
"""

import base64
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    Batches,
    make_arrow_udf,
    to_list_array,
    map_batches,
    map_texts,
    sanitize_text,
    iter_text_slices,
)
from lendlake.llm.frames import with_struct_fields
from lendlake.llm.tokens import ID_TYPE
from lendlake.operators.joins import repartition_for_fanout

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of characters on either side of a position that can affect whether it is a boundary.
_CONTEXT_CHARS = 4
_DOCUMENT_COLUMNS = ["name", "content", "copies"]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ranks keyed by token bytes, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. ``pattern`` must not look behind."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> bytes:
        try:
            ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a run of a million whitespace characters.
            matches = regex.finditer(self.pattern, text)
            ids = np.concatenate(
                [self._unsplit.encode_ordinary(match[0]) for match in matches]
            )
        return ids.astype(ID_TYPE, copy=False).tobytes()

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row's ids to bytes, or null if the ids are null, truncated or unknown."""
        has_valid_length = (
            pc.binary_length(encoded).fill_null(1).to_numpy() % ID_TYPE.itemsize == 0
        )
        rows = pc.if_else(has_valid_length, encoded, b"").to_pylist()
        ids = np.minimum(np.frombuffer(b"".join(rows), ID_TYPE), len(self._tokens) - 1)
        tokens = to_list_array(
            self._tokens.take(ids), np.fromiter(map(len, rows), int) // ID_TYPE.itemsize
        )
        return pc.if_else(has_valid_length, pc.binary_join(tokens, b""), None)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._split_by(self.pattern)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._split_by("(?s).+")

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null sentinel for out-of-range ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )

    def _split_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row and return its key, ``ids`` and ``n_tokens``.

    Special tokens are treated as ordinary text. Texts that fit in one chunk are encoded without a
    shuffle. If two adjacent chunks share no boundary, the text from the previous shared boundary
    onward is encoded as one piece, so the ids never depend on chunk size. Null text yields no ids.
    Duplicate rows and rows with a null key each get their own result. Other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts_df = docs.select(
        F.col(key_col).cast("long").alias("name"), F.col(text_col).alias("text")
    )
    is_long = F.zeroifnull(F.octet_length("text")) > chunk_chars + overlap_chars
    sanitized_cols = {"text": sanitize_text("text")}
    short_df, long_df = (
        texts_df.filter(condition).withColumns(sanitized_cols)
        for condition in (~is_long, is_long)
    )

    pieces_df = split_texts(long_df, vocabulary.pattern, chunk_chars, overlap_chars)
    merged_df = _encode_pieces(
        repartition_for_fanout(pieces_df, *_DOCUMENT_COLUMNS, "piece"), broadcast_vocab
    ).groupBy(*_DOCUMENT_COLUMNS)
    merged_df = merged_df.agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids")
    )
    exploded_df = merged_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )

    encoded_df = (
        _encode_pieces(short_df, broadcast_vocab)
        .union(exploded_df.select("name", "ids"))
        .toDF(key_col, "ids")
    )
    return encoded_df.withColumn(
        "n_tokens", F.expr(f"octet_length(ids) DIV {ID_TYPE.itemsize}")
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column of raw bytes, which may not be valid UTF-8.

    The value is null if the ids are null, truncated or out of vocabulary. An existing ``decoded``
    column is overwritten.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(encoded: pa.Array) -> pa.Array:
        slices = iter_text_slices(encoded.fill_null(b""))
        return pa.concat_arrays(
            [broadcast_vocab.value.decode(encoded[row_slice]) for row_slice in slices]
        )

    return df.withColumn("decoded", make_arrow_udf(decode, "binary")(ids_col))


def split_texts(
    texts_df: DataFrame, pattern: str, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each (``name``, ``text``) row into numbered pieces that can be encoded independently."""
    return _merge_chunk_overlaps(
        _pre_tokenise(
            _split_into_chunks(texts_df, chunk_chars, overlap_chars),
            pattern,
            chunk_chars,
            overlap_chars,
        ),
        chunk_chars,
    )


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into chunks shuffled across the cluster, counting duplicate rows in ``copies``."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, text in enumerate(map(pa.StringScalar.as_py, batch["text"])):
                starts = range(0, max(1, len(text) - overlap_chars), chunk_chars)
                chunks = pa.array(
                    text[pos : pos + chunk_chars + overlap_chars] for pos in starts
                )
                doc_keys = batch.select(["name", "content"]).take(
                    [row_index] * len(chunks)
                )
                chunk_keys = doc_keys.append_column(
                    "chunk", pa.array(range(len(chunks)))
                )
                yield chunk_keys.append_column("text", chunks)

    schema = "name long, content string, chunk long, text string"
    chunks_df = map_batches(
        texts_df.withColumn("content", F.sha2("text", 256)), split_batches, schema
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(F.count("*").alias("copies"))


def _pre_tokenise(
    chunks_df: DataFrame, pattern: str, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Add the ``head`` and ``tail`` overlap boundaries, as offsets from each overlap's start."""

    def find_boundaries(texts: pa.Array) -> Iterator[dict]:
        for text in texts.to_pylist():
            starts = [match.start() for match in regex.finditer(pattern, text)]
            yield {
                "head": [
                    pos
                    for pos in starts
                    if pos < overlap_chars and _is_safe_boundary(text, pos)
                ],
                "tail": [
                    pos - chunk_chars
                    for pos in starts
                    if pos >= chunk_chars and _is_safe_boundary(text, pos)
                ],
            }

    struct_type = pa.struct({name: pa.list_(pa.int32()) for name in ("head", "tail")})
    boundaries = map_texts(
        F.col("text"),
        lambda texts: pa.array(find_boundaries(texts), struct_type),
        "head array<int>, tail array<int>",
    )
    return with_struct_fields(chunks_df, boundaries, ["head", "tail"])


def _is_safe_boundary(text: str, pos: int) -> bool:
    """Check that a boundary is independent of later text and also valid for the encoder.

    Whitespace splits differently at the end of a piece, and regex engines disagree on recently
    added Unicode characters.
    """
    if (
        not _CONTEXT_CHARS <= pos <= len(text) - _CONTEXT_CHARS
        or text[pos - 1].isspace()
    ):
        return False
    return "Cn" not in map(
        unicodedata.category, text[pos - _CONTEXT_CHARS : pos + _CONTEXT_CHARS]
    )


def _merge_chunk_overlaps(chunks_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Trim chunk overlaps at shared boundaries and return the ``text`` of each ``piece``.

    A shared boundary is a valid split point only if every earlier pair of chunks also has one.
    """
    chunk_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("chunk")
    shared_boundary = F.array_min(
        F.array_intersect(F.lag("tail").over(chunk_window), "head")
    )
    boundaries_df = chunks_df.withColumn(
        "seam", F.when(F.col("chunk") == 0, 0).otherwise(shared_boundary)
    )
    start = F.zeroifnull("seam")
    stop = F.coalesce(chunk_chars + F.lead(start).over(chunk_window), F.length("text"))
    first_unmatched_chunk = F.min(F.when(F.col("seam").isNull(), F.col("chunk"))).over(
        chunk_window
    )
    trimmed_df = boundaries_df.withColumns(
        {
            "text": F.substring("text", start + 1, stop - start),
            "piece": F.coalesce(first_unmatched_chunk - 1, "chunk"),
        }
    )
    merged_text = F.expr("listagg(text) WITHIN GROUP (ORDER BY chunk)")
    return trimmed_df.groupBy(*_DOCUMENT_COLUMNS, "piece").agg(
        merged_text.alias("text")
    )


def _encode_pieces(pieces_df: DataFrame, broadcast_vocab: Broadcast) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids = map(
                    broadcast_vocab.value.encode, batch["text"][row_slice].to_pylist()
                )
                passthrough = batch[row_slice].drop_columns("text")
                yield passthrough.append_column("ids", pa.array(ids, pa.binary()))

    passthrough_ddl = pieces_df.drop("text").schema.toNullable().toDDL()
    return map_batches(pieces_df, encode, f"{passthrough_ddl}, ids binary")
