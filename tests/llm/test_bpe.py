"""Test byte-level BPE against tiktoken, and against the tokenizers library on whole texts."""

import base64
import hashlib
import os
import random
from functools import cache
from pathlib import Path

import pytest
import tiktoken

from flowcast.llm import bpe, jobs
from tests.comparison import records, to_sorted_tuples
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side

# The GPT-2 pre-tokenization regex.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _file(name=bpe.DEFAULT_RANKS):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_tiktoken_encoding(name=bpe.DEFAULT_RANKS):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, _file(name).read_text().splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _make_edge_case_texts():
    rng = random.Random(5)
    fragments = [
        *" \n\t\r\v\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000«—、",
        " ",
        " ",
        "'s",
        "'",
        "ll",
        "é",
        "12",
        "🚧",
        "a",
    ]
    random_chars = [chr(code_point) for code_point in rng.sample(range(0xD800), 3000)]
    return [
        "".join(rng.choices(pool, k=rng.randint(0, 14)))
        for pool in (fragments, random_chars)
        for _ in range(1500)
    ]


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *_make_edge_case_texts(),
        corpus.very_long_text() * 3,
        "a" * 20_000,
        " " * 5000,
    ]
    vocabulary = bpe.load_vocabulary(_file(name))
    df = corpus.table(spark, "documents", [(None, t) for t in texts])
    actual = records(bpe.decode(bpe.encode(df, vocabulary), vocabulary))
    assert len(actual) == len(texts)
    for row in actual:
        assert row["token_ids"] == _load_tiktoken_encoding(name).encode_ordinary(
            row["text"] or ""
        )
        assert (row["decoded_text"], row["label"]) == (row["text"] or "", "extra")


def test_offsets_match_tokenizers_library(spark):
    vocabulary = bpe.load_vocabulary()
    df = corpus.table(spark, "documents", list(enumerate(_make_edge_case_texts())))
    for row in records(bpe.encode(df, vocabulary, with_offsets=True)):
        expected = vocabulary.tokenizer.encode(row["text"]).offsets
        assert [
            (span["start"], span["end"]) for span in row["token_offsets"]
        ] == expected


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(spark):
    ids = _load_tiktoken_encoding().encode_ordinary("a🚧")
    id_sequences = [ids, ids[:-1], None, [ids[0], None, -1, 2**40]]
    df = spark.createDataFrame(list(enumerate(id_sequences)), "n int, ids array<long>")
    decoded = to_sorted_tuples(
        bpe.decode(df, bpe.load_vocabulary(), "ids").select(
            "n", "decoded_text", "decoded_bytes"
        )
    )
    assert [row[1] for row in decoded] == ["a🚧", "a\ufffd", "", "a\ufffd\ufffd\ufffd"]
    assert decoded[1][2] == "a🚧".encode()[:-1]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    encoded = bpe.encode(
        spark.sql("SELECT string(X'61FF62') AS text"),
        bpe.load_vocabulary(),
        with_decoded=True,
    )
    assert to_sorted_tuples(encoded.select("decoded_bytes")) == [("a\ufffdb".encode(),)]


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir):
    expected = []
    for row in corpus.stored(sample_dir, "documents"):
        ids = _load_tiktoken_encoding().encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert to_sorted_tuples(jobs.token_digests(spark, sample_dir)) == sorted(expected)
