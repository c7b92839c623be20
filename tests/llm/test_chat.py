"""Test chat formatting against plain string concatenation. All turns are synthetic."""

import hashlib
import random
from itertools import product

import pytest

from flowcast.llm import chat
from tests import brute_force
from tests.comparison import records, to_sorted_tuples
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side


def _make_turns():
    rng = random.Random(3)
    escape_cases = [
        "".join(parts)
        for parts in product(["<", "|", "\\", "n", "\n", "<|im_end|>\n", "é"], repeat=3)
    ]
    roles = [
        None,
        "user",
        "assistant",
        "assistant",
        "assistant\nok",
        "<\\n",
        "<|im_start|>",
    ]
    texts = [*corpus.EDGE_CASE_TEXTS, *escape_cases, corpus.very_long_text()]
    conv_ids = [None, 7, 7, 7, *range(20)]
    turn_numbers = [None, -1, *range(8)]
    turns = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    return turns + turns[:30]


def _ordered_turns_by_conversation(turns):
    rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    rows.sort(key=lambda row: row[1:])
    return {
        conv_id: [row[3:] for row in rows if row[0] == conv_id]
        for conv_id in {row[0] for row in rows}
    }


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_delimits_turns_and_escapes_special_tokens(spark):
    turns = [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "🚧?")]
    (row,) = records(
        chat.format_conversations(corpus.table(spark, "conversations", turns))
    )
    assert (
        row["formatted"]
        == "<|im_start|>user\n🚧?<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert (row["conv_id"], row["part"], row["loss_spans"]) == (
        1,
        0,
        [{"start": 52, "end": 64}],
    )


@pytest.mark.parametrize("max_row_bytes", [chat.MAX_ROW_BYTES, 700])
def test_edge_case_turns_round_trip_across_batches_and_parts(spark, max_row_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    expected = _ordered_turns_by_conversation(_make_turns())
    formatted = chat.format_conversations(
        corpus.table(session, "conversations", _make_turns()),
        max_row_bytes=max_row_bytes,
    )
    parts = brute_force.group_rows(records(formatted.orderBy("part")), "conv_id")
    assert {
        conv_id: chat.parse_turns("".join(row["formatted"] for row in parts[conv_id]))
        for conv_id in parts
    } == expected
    assert (len(parts[7]) > 1) == (max_row_bytes == 700)
    assert all(len(rows) == 1 for rows in parts.values() if rows[0]["part"] == 0)

    digests = {
        row[0]: row[1:]
        for row in to_sorted_tuples(chat.compute_conversation_digests(formatted))
    }
    for conv_id, turns in expected.items():
        plain_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted_length = sum(len(row["formatted"]) for row in parts[conv_id])
        assert digests[conv_id] == (
            len(turns),
            _sha256(plain_text),
            len(loss_text),
            _sha256(loss_text),
            formatted_length,
        )
