"""Byte-level BPE encoding and decoding.

The ``tokenizers`` library applies the merges. It operates on characters, so each byte is mapped to a printable
character, and decoding reverses the mapping. Texts are pre-split at boundaries where the pre-tokenizer regex
would also split, so each task tokenizes a word only once, however often it occurs.
"""

import base64
import os
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from flowcast.llm import batches
from flowcast.llm.documents import clean_text
from flowcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + n for n, byte in enumerate(_NON_PRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup tables for ASCII whitespace. The second also covers the UTF-8 lead bytes of all other whitespace.
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_BE_WHITESPACE = (np.arange(256) <= 0x20) | np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

_BATCH_BYTES = 4 << 20
_PIECES_PER_CALL = 512
_PIECE_CACHE_SIZE = 400_000


class Vocabulary(NamedTuple):
    """A tokenizer and its lookup table from token id to bytes."""

    tokenizer: Tokenizer
    token_bytes: pa.Array


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a file of base64 tokens and their ranks, defaulting to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``.

    The file is only needed on the driver. Texts are pre-tokenized with the GPT-2 regex. No special
    tokens are defined, so special-token strings are encoded as ordinary text.
    """
    ranks_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )
    entries = (line.split() for line in ranks_path.read_text().splitlines() if line)
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, rank in entries
    }
    if any(chr(character) not in ranks for character in CHARACTER_TO_BYTE):
        raise ValueError(f"{ranks_path} lacks a token for some byte")
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    bytes_by_rank = {
        rank: token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        for token, rank in ranks.items()
    }
    return Vocabulary(
        tokenizer,
        pa.array(
            [bytes_by_rank.get(rank) for rank in range(max(bytes_by_rank) + 1)],
            pa.binary(),
        ),
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    with_offsets: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for the full text of each row, replacing any existing output columns.

    ``with_offsets`` adds ``token_offsets``, the zero-based ``start`` and ``end`` character offsets of each token.
    A character split across tokens is included in each of their spans. ``with_decoded`` adds ``decoded_bytes``
    by decoding the ids in the same task. A null text is treated as empty and produces no tokens.
    """
    fields = {"token_ids": "array<int>"}
    fields |= (
        {"token_offsets": "array<struct<start: int, end: int>>"} if with_offsets else {}
    )
    fields |= {"decoded_bytes": "binary"} if with_decoded else {}
    return_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encode_batch = partial(
        _encode,
        _PieceEncoder(_broadcast_vocabulary(documents, vocabulary)),
        with_offsets,
        with_decoded,
    )
    encoded = batches.batched_udf(
        encode_batch, return_type, _BATCH_BYTES, max_rows=1 << 20
    )(clean_text(text_column))
    return documents.withColumns({name: encoded[name] for name in fields})


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into ``decoded_bytes`` and ``decoded_text``, replacing those columns if they exist.

    A character may span multiple tokens, so all bytes are concatenated before UTF-8 decoding. Incomplete characters
    become U+FFFD in the text. Null lists are treated as empty; null and unknown ids decode to U+FFFD.
    """
    ids = coalesce(col(ids_column).cast("array<long>"), array())
    decoded = batches.batched_udf(
        partial(_decode, _broadcast_vocabulary(df, vocabulary)), "binary"
    )(ids)
    return df.withColumns(
        {
            "decoded_bytes": decoded,
            "decoded_text": make_valid_utf8(decoded.cast("string")),
        }
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the vocabulary (a few megabytes) so each Python worker loads it once for all its tasks."""
    return df.sparkSession.sparkContext.broadcast(tuple(vocabulary))


class _PieceEncoder:
    """Per-task encoder for pieces between safe split points. Caches the first ``_PIECE_CACHE_SIZE`` distinct pieces."""

    def __init__(self, shared: Broadcast):
        self.shared = shared
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the cumulative byte offsets of a token sequence, starting at zero."""
        return batches.sizes_to_offsets(
            np.diff(batches.get_offsets(self.shared.value[1]))[ids]
        )

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, tokenizing only cache misses."""
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._pieces, pieces]))
        ids = pa.concat_arrays(
            [self._ids, self._merge(dict_encoded.dictionary[len(self._pieces) :])]
        )
        ids_per_piece = ids.take(dict_encoded.indices[len(self._pieces) :])
        self._pieces, self._ids = (
            dict_encoded.dictionary[:_PIECE_CACHE_SIZE],
            ids[:_PIECE_CACHE_SIZE],
        )
        return ids_per_piece

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Concatenate pieces at safe split points, tokenize them together, and recover boundaries from token lengths."""
        data, offsets = batches.flatten_bytes(pieces)
        is_continuation = _safe_split_mask(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        is_continuation[::_PIECES_PER_CALL] = False
        texts = (
            batches.as_binary(data, offsets[~is_continuation])
            .view(pa.string())
            .to_pylist()
        )
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = (
            self.shared.value[0].encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return batches.as_lists(ids, np.searchsorted(self.token_ends(ids), offsets))


def _encode(
    encoder: _PieceEncoder, with_offsets: bool, with_decoded: bool, texts: pa.Array
) -> pa.Array:
    data, text_offsets = batches.flatten_bytes(texts)
    split_mask = _safe_split_mask(data)
    split_mask[text_offsets] = True
    split_offsets = np.flatnonzero(split_mask)
    ids, piece_offsets = batches.flatten_lists(
        encoder.ids_of(batches.as_binary(data, split_offsets))
    )
    offsets = piece_offsets[np.searchsorted(split_offsets, text_offsets)]

    fields = {"token_ids": batches.as_lists(ids, offsets)}
    if with_offsets:
        # Count the characters that start before each byte offset, skipping UTF-8 continuation bytes.
        char_offsets = batches.sizes_to_offsets(data >> 6 != 2)
        token_bounds = encoder.token_ends(ids)
        text_starts = char_offsets[text_offsets][batches.owners(offsets)]
        start = char_offsets[token_bounds[:-1] + 1] - 1 - text_starts
        end = char_offsets[token_bounds[1:]] - text_starts
        spans = batches.as_struct(
            start=start.astype(np.int32), end=end.astype(np.int32)
        )
        fields["token_offsets"] = batches.as_lists(spans, offsets)
    if with_decoded:
        fields["decoded_bytes"] = _decode(encoder.shared, fields["token_ids"])
    return batches.as_struct(**fields)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag offsets where whitespace precedes a visible character, which starts a regex match. Includes the end offset."""
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[: len(data[1:])] = (
        _IS_WHITESPACE[data[:-1]] & ~_MAY_BE_WHITESPACE[data[1:]]
    )
    return split_mask


def _decode(shared: Broadcast, id_lists: pa.Array) -> pa.Array:
    _, token_bytes = shared.value
    lookup_table = pa.concat_arrays([token_bytes, pa.nulls(1, pa.binary())]).fill_null(
        "�".encode()
    )
    ids, offsets = batches.flatten_lists(id_lists)
    lookup_ids = np.where(
        (ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes)
    ).astype(np.int32, copy=False)
    data, token_offsets = batches.flatten_bytes(lookup_table.take(lookup_ids))
    return batches.as_binary(data, token_offsets[offsets])
