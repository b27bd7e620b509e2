"""Tokenize documents with a ``tokenizers`` file and split them into pieces that fit a sequence.

Token ids are stored as ``binary`` (little-endian unsigned 32-bit integers), the format that
training code memory-maps.
"""

import os
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from lendlake.llm.batches import Batches, map_batches, sanitize_text, iter_slices

ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 4 << 20
# Matches a word of Latin-1 letters with optional trailing ASCII punctuation.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:;?]*)$"
_PROBE_TEXT = (
    "The  QUICK\tfox's Größe, déjà-vu!\n\n(1984) it's  naïve... ΟΔΟΣ 書物 ÉTÉ?! end "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: ``id_col``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded without special tokens and terminated with ``end_id``. Only documents
    longer than ``max_tokens`` are split, into full pieces plus a remainder. Null or empty text
    yields just ``end_id``. Every row is treated as a document regardless of its id, and other
    columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_piece = max_tokens * ID_TYPE.itemsize

    def split_into_pieces(doc_ids: pa.Array, encoded: pa.Array) -> pa.RecordBatch:
        row_indices, piece_indices, pieces = zip(
            *(
                (row_index, piece_index, ids[start : start + bytes_per_piece])
                for row_index, ids in enumerate(
                    document.as_py() + eos_bytes for document in encoded
                )
                for piece_index, start in enumerate(range(0, len(ids), bytes_per_piece))
            )
        )
        columns = {
            "name": doc_ids.take(list(row_indices)),
            "piece": np.array(piece_indices, np.int32),
            "start": np.array(piece_indices, np.int64) * max_tokens,
            "length": np.fromiter(map(len, pieces), np.int64) // ID_TYPE.itemsize,
            "ids": pa.array(pieces, pa.binary()),
        }
        return pa.record_batch(columns)

    def tokenize(batches: Batches) -> Batches:
        encode = _build_encoder(definition.value)
        for batch in batches:
            doc_ids, texts = batch.columns
            sizes = pc.binary_length(texts).to_numpy()
            for row_slice in iter_slices(sizes, _TEXT_BYTES_PER_BATCH, len(sizes)):
                yield split_into_pieces(doc_ids[row_slice], encode(texts[row_slice]))

    texts = docs.select(docs[id_col].cast("long"), sanitize_text(text_col))
    schema = "name long, piece int, start long, length long, ids binary"
    return map_batches(texts, tokenize, schema).withColumnRenamed("name", id_col)


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return the per-word encoder if it gives the same ids on a probe text, else a per-text one."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_encoder = _WordEncoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    if word_encoder(probe).equals(_encode_each(tokenizer, probe)):
        return word_encoder
    return partial(_encode_each, tokenizer)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoded = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    return pa.array((np.array(ids, ID_TYPE).tobytes() for ids in encoded), pa.binary())


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    distinct = values.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


class _WordEncoder:
    """Per-word encoder, 10x faster for byte-level tokenizers that lowercase and drop whitespace.

    Each distinct word in a slice is encoded once. The letters of a plain word form one pre-token
    that normalization only lowercases, so they are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = {
            n: byte_level.pre_tokenize_str(chr(n))[0][0] for n in range(0x41, 0x100)
        }

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_distinct(self._encode_words, words.values)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        letter_ids = _encode_distinct(
            self._encode_letters, pc.utf8_lower(letters).fill_null("")
        )
        remainder_ids = _encode_distinct(
            partial(_encode_each, self._tokenizer), pc.coalesce(punctuation, words)
        )
        return pc.binary_join_element_wise(letter_ids, remainder_ids, b"")

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        pre_tokens = (
            w if w.isascii() else w.translate(self._spelling) for w in words.to_pylist()
        )
        encoded = (
            b"".join([t.id.to_bytes(4, "little") for t in tokenize(word)])
            for word in pre_tokens
        )
        return pa.array(encoded, pa.binary())
