"""Tests that compare strict JSON parsing with Python's parser. All documents, valid or malformed, are synthetic."""

import json
import random
import time

from pyspark.sql.functions import col, size

from flowcast.functions import json_text
from tests.comparison import evaluate_expression

_STRINGS = [
    "",
    "a",
    "a,b",
    '"',
    "\\",
    '\\"',
    "]",
    "{[",
    "a:b",
    " x ",
    "null",
    "\n\t",
    "é临🚧",
    " ",
]


def _random_json_value(rng, depth):
    kind = rng.choice(["plain", "array", "object"]) if depth else "plain"
    if kind == "array":
        return [_random_json_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    if kind == "object":
        return {
            rng.choice(_STRINGS): _random_json_value(rng, depth - 1)
            for _ in range(rng.randint(0, 3))
        }
    return rng.choice([*_STRINGS, None, True, False, 0, -12, 1.5e300, 2**70])


def _make_documents():
    rng = random.Random(1)
    dump_options = [
        {"separators": (",", ":")},
        {"indent": 1},
        {"ensure_ascii": False, "separators": (" , ", " : ")},
    ]
    values = [
        _random_json_value(rng, depth) for depth in (1, 2, 4, 8) for _ in range(400)
    ]
    return values, [
        f" {json.dumps(value, **rng.choice(dump_options))}\n" for value in values
    ]


def _document_column():
    return json_text.document(col("value"))


def test_object_members_match_python_parser(spark):
    values, documents = _make_documents()
    for value, actual in zip(
        values,
        evaluate_expression(spark, json_text.members(_document_column()), documents),
    ):
        parsed = (
            None
            if actual is None
            else {key: json.loads(raw_json) for key, raw_json in actual}
        )
        assert parsed == (value if isinstance(value, dict) else None)


def test_array_elements_match_python_parser(spark):
    values, documents = _make_documents()
    for value, actual in zip(
        values,
        evaluate_expression(
            spark, json_text.parse_array(_document_column()), documents
        ),
    ):
        parsed = (
            None if actual is None else [json.loads(raw_json) for raw_json in actual]
        )
        assert parsed == (value if isinstance(value, list) else None)


def test_rejects_anything_but_single_strict_json_value(spark):
    malformed = [
        None,
        "",
        " ",
        "{",
        "{} {}",
        "{},{}",
        "1,2",
        "1],[2",
        "{}]",
        "[1,]",
        "{'a':1}",
        "{a:1}",
        '{"a":01}',
    ]
    malformed += [
        '{"a":NaN}',
        '{"a":+1}',
        '{"a":.5}',
        '{"a":"\n"}',
        '{"a":"\\x"}',
        "{} // note",
        "﻿{}",
        "tru",
    ]
    assert evaluate_expression(spark, _document_column(), malformed) == [None] * len(
        malformed
    )


def test_preserves_value_formatting_and_keeps_last_duplicate_key(spark):
    cases = {
        '{"a":1.50}': "1.50",
        '{"a":-0}': "-0",
        '{"a": [1 , 2E0] }': "[1 , 2E0]",
        '{"a":" \\u00fc\\" "}': ' ü" ',
        '{"a":"null"}': "null",
        '{"a":null}': None,
        '{"a":1,"b":{"a":3},"\\u0061":2}': "2",
        '{"a":1,"b":{"a":3},"a":2}': "2",
        '{"b":":","a":"}, ","c":{"a":0}}': "}, ",
        '{"A":1}': None,
    }
    assert evaluate_expression(
        spark,
        json_text.as_text(json_text.members(_document_column())["a"]),
        list(cases),
    ) == list(cases.values())


def test_parses_large_documents_without_truncation(spark):
    documents = [
        json.dumps([{"n": [n]} for n in range(50_000)]),
        json.dumps(['\\"' * 200_000, 1]),
    ]
    assert evaluate_expression(
        spark, size(json_text.parse_array(_document_column())), documents
    ) == [50_000, 2]


def test_deeply_nested_element_does_not_make_array_parsing_quadratic(spark):
    def measure_parse_seconds(*extra_elements):
        start_time = time.perf_counter()
        sizes = evaluate_expression(
            spark,
            size(json_text.parse_array(_document_column())),
            [json.dumps([*extra_elements, *[{"n": 1}] * 60_000])],
        )
        assert sizes == [60_000 + len(extra_elements)]
        return time.perf_counter() - start_time

    assert measure_parse_seconds([[[[[[1, 2]]], 3]]]) < 5 * measure_parse_seconds() + 10
