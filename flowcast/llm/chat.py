"""Format conversations for training using columnar byte assembly.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are escaped so they cannot be
mistaken for markers: a backslash is inserted after every ``<`` that precedes ``|`` or a backslash, and a newline
in a role becomes ``<\\n``.

The segment lengths in a batch determine their offsets in a single buffer, and each segment type is scattered
into it in one step. A conversation's turns are adjacent, so its text is a contiguous slice of that buffer.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    octet_length,
    replace,
    struct,
)

from flowcast.llm import batches
from flowcast.llm.documents import clean_text
from flowcast.operators.joins import lookup_join
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.sources.folders import materialize

register_pickle_by_value(__name__)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLES = ("assistant",)
MAX_ROW_BYTES = 8 << 20

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_MARKER_BYTES = len(TURN_START) + 1 + len(TURN_END)
_BATCH_BYTES = 1 << 20
_FORMATTED_SCHEMA = (
    "part long, formatted string, loss_spans array<struct<start: long, end: long>>"
)
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    loss_roles: tuple[str, ...] = LOSS_ROLES,
    max_row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Apply the chat template, returning each conversation's id, ``part`` 0, ``formatted`` text and ``loss_spans``.

    Loss spans are zero-based, half-open ``[start, end)`` character ranges covering the escaped texts of
    ``loss_roles``. Turns are sorted by turn number, nulls last, with ties broken by role and text. Every row is
    a turn, including duplicates. A null role or text is treated as empty, and null ids form one conversation.

    A conversation larger than ``max_row_bytes`` is distributed across tasks and split into several rows at turn
    boundaries. Their ``part`` values are positive and increasing, but not consecutive. Concatenate the texts in
    ``part`` order to get the full conversation.
    """
    turns_df = turns.select(
        struct(col(id_column).alias("id")).alias("key"),
        col(turn_column).alias("turn"),
        clean_text(role_column).alias("role"),
        clean_text(text_column).alias("text"),
    )
    escaped_role = replace(_escape("role"), lit("\n"), lit("<\\n"))
    escaped_text = _escape("text")
    turn_bytes = octet_length(escaped_role) + octet_length(escaped_text) + _MARKER_BYTES
    sort_keys = ["key", asc_nulls_last("turn"), "role", "text"]
    output_schema = f"id {turns.select(id_column).dtypes[0][1]}, {_FORMATTED_SCHEMA}"

    def sort_and_format(partitioned_df: DataFrame) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
            "key.id",
            escaped_role.alias("role"),
            escaped_text.alias("text"),
            col("role").isin(*loss_roles).alias("trained"),
        )
        return sorted_df.mapInArrow(
            partial(_format_partition, max_row_bytes), output_schema
        ).withColumnRenamed("id", id_column)

    oversized_df = materialize(
        turns_df.groupBy("key")
        .agg(F.sum(turn_bytes).alias("bytes"))
        .filter(col("bytes") > max_row_bytes)
    )
    if oversized_df.isEmpty():
        return sort_and_format(turns_df.repartition("key")).withColumn(
            "part", lit(0).cast("long")
        )
    flagged_df = lookup_join(turns_df, oversized_df, ["key"], "text", "left")
    unsplit_df = sort_and_format(
        flagged_df.filter(col("bytes").isNull()).repartition("key")
    )
    split_df = sort_and_format(
        flagged_df.filter(col("bytes").isNotNull()).repartitionByRange(*sort_keys)
    )
    return unsplit_df.withColumn("part", lit(0).cast("long")).union(
        materialize(split_df)
    )


def compute_conversation_digests(
    formatted: DataFrame, id_column: str = "conv_id"
) -> DataFrame:
    """Parse and hash formatted conversations to validate a training set against its source without comparing texts.

    For each conversation, returns ``n_turns``; ``turns_sha256`` over each role and text, both newline-terminated;
    ``loss_chars`` and ``loss_sha256`` over the unescaped text in the loss spans; and ``formatted_chars``.
    Hashing is sequential, so all parts of an oversized conversation stream through a single task.
    """
    conversations_df = formatted.select(
        col(id_column).alias("id"), "part", "formatted", "loss_spans"
    )
    split_df = (
        conversations_df.filter(col("part") > 0)
        .repartition("id")
        .sortWithinPartitions("id", "part")
    )
    output_schema = f"id {conversations_df.dtypes[0][1]}, {_DIGESTS_SCHEMA}"
    digests_df = conversations_df.filter(col("part") == 0).mapInArrow(
        _digest_partition, output_schema
    )
    return digests_df.union(
        split_df.mapInArrow(_digest_partition, output_schema)
    ).withColumnRenamed("id", id_column)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into its original (role, text) pairs."""
    return [
        (unescape(role.replace("<\\n", "\n")), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    """Reverse the escaping applied by the chat template."""
    return text.replace("<\\", "<")


def _escape(column: str) -> Column:
    return replace(replace(column, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def _format_partition(
    max_row_bytes: int, turns: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_part_id = (TaskContext.get().partitionId() << 32) + 1
    for batch, conversation_offsets in _iter_conversation_batches(turns, max_row_bytes):
        texts, spans = _assemble_conversations(batch, conversation_offsets)
        part_ids = next_part_id + np.arange(len(texts))
        next_part_id += len(texts)
        ids = batch["id"].take(conversation_offsets[:-1])
        yield pa.record_batch(
            {"id": ids, "part": part_ids, "formatted": texts, "loss_spans": spans}
        )


def _iter_conversation_batches(
    turns: Iterator[pa.RecordBatch], max_row_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of sorted turns with conversation offsets. Only oversized conversations are split."""
    carryover = None
    for batch in turns:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        turn_bytes = (
            sum(np.diff(batches.get_offsets(batch[name])) for name in ("role", "text"))
            + _MARKER_BYTES
        )
        byte_offsets = batches.sizes_to_offsets(turn_bytes)
        conversation_indices = pc.dictionary_encode(
            batch["id"], null_encoding="encode"
        ).indices.to_numpy()
        part_indices = (
            byte_offsets[:-1]
            - byte_offsets[np.searchsorted(conversation_indices, conversation_indices)]
        ) // max_row_bytes
        part_starts = np.flatnonzero(
            np.r_[
                True,
                (np.diff(conversation_indices) != 0) | (np.diff(part_indices) != 0),
            ]
        )
        for start, stop in batches.iter_batch_bounds(
            np.diff(byte_offsets[part_starts]), _BATCH_BYTES
        ):
            yield batch[part_starts[start] : part_starts[stop]], part_starts[
                start : stop + 1
            ] - part_starts[start]
        carryover = batch[part_starts[-1] :]
    if carryover is not None:
        yield carryover, np.array([0, len(carryover)])


def _assemble_conversations(
    turns: pa.RecordBatch, conversation_offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Build the text and loss spans of each conversation delimited by ``conversation_offsets``."""
    start_markers, newlines, end_markers = (
        pa.repeat(marker, len(turns)) for marker in (TURN_START, "\n", TURN_END)
    )
    segments = [start_markers, turns["role"], newlines, turns["text"], end_markers]
    byte_offsets, char_offsets = (
        batches.sizes_to_offsets(
            np.column_stack([length_fn(segment) for segment in segments]).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for segment, target_offsets in zip(
        segments, byte_offsets[:-1].reshape(len(turns), -1).T
    ):
        _scatter(segment, target_offsets, np.frombuffer(buffer, np.uint8))

    segment_bounds = conversation_offsets * len(segments)
    loss_mask = turns["trained"].to_numpy(zero_copy_only=False)
    relative_offsets = (
        char_offsets[:-1].reshape(len(turns), -1).T
        - char_offsets[segment_bounds][batches.owners(conversation_offsets)]
    )
    *_, text_start, text_end = relative_offsets[:, loss_mask]
    spans = batches.as_lists(
        batches.as_struct(start=text_start, end=text_end),
        batches.sizes_to_offsets(loss_mask)[conversation_offsets],
    )
    return (
        batches.as_binary(buffer, byte_offsets[segment_bounds]).view(pa.string()),
        spans,
    )


def _scatter(values: pa.Array, target_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy each value's bytes to its target offset. Values too large to index per byte are copied as a slice."""
    data, offsets = batches.flatten_bytes(values)
    sizes = np.diff(offsets)
    for start, stop in batches.iter_batch_bounds(sizes, _BATCH_BYTES):
        single_value_slice = slice(
            target_offsets[start], target_offsets[start] + sizes[start]
        )
        targets = (
            single_value_slice
            if stop - start == 1
            else batches.concat_ranges(target_offsets[start:stop], sizes[start:stop])
        )
        output[targets] = data[offsets[start] : offsets[stop]]


def _digest_partition(formatted: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in formatted
        for row in zip(batch["id"], batch["formatted"], batch["loss_spans"])
    )
    buffered_rows = []
    for conversation_id, parts in groupby(rows, key=lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, part, spans in parts:
            part = part.as_py()
            turns = parse_turns(part)
            loss_text = "".join(
                unescape(part[span["start"] : span["end"]]) for span in spans.as_py()
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(part)
        buffered_rows.append(
            {
                "id": conversation_id,
                "n_turns": n_turns,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": loss_hash.hexdigest(),
                "formatted_chars": formatted_chars,
            }
        )
        if len(buffered_rows) == 4096:
            yield pa.RecordBatch.from_pylist(buffered_rows)
            buffered_rows = []
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows)
