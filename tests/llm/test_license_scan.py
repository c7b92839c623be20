"""Tests for license scanning on reworded and modified texts. All copyright holders are fictional."""

from importlib import resources

import pytest

from flowcast.llm import jobs
from flowcast.llm.known_licenses import known_licenses
from flowcast.llm.license_scan import scan_licenses
from tests.comparison import to_sorted_tuples
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side

TEXTS = {
    file.name[:-4]: file.read_text()
    for file in resources.files("flowcast.llm").joinpath("licenses").iterdir()
}


def _scan_licenses(spark, texts):
    result_df = scan_licenses(
        corpus.table(spark, "documents", list(enumerate(texts))), known_licenses(spark)
    )
    return [row[1:] for row in to_sorted_tuples(result_df)]


def test_detects_known_licenses_in_comments_with_extra_copyright_lines(shuffling_spark):
    def wrap_in_comment(text):
        lines = [
            "Copyright © 2019-2024 Some One <one@example.org>",
            "All rights reserved.",
            *text.upper().split("\n"),
        ]
        return "/*\r\n" + "".join(f" * {line}\r\n" for line in lines) + " */"

    actual = _scan_licenses(shuffling_spark, map(wrap_in_comment, TEXTS.values()))
    assert [row[0] for row in actual] == [name.partition("_")[0] for name in TEXTS]


def test_ignores_formatting_and_spelling_variants_but_rejects_changed_wording(spark):
    body = TEXTS["MIT"][TEXTS["MIT"].index("Permission") :]
    respelled = (
        body.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "owners")
        .replace(" and ", " & ")
    )
    equivalent = [
        body.replace(" ", "\n"),
        " ".join(body.split()).replace('"', "”"),
        respelled,
    ]
    altered = [
        body.replace("free of charge", "for a fee"),
        f"{body} It shall be used for good.",
        body[:-30],
    ]
    assert (
        _scan_licenses(spark, equivalent + altered)
        == [("MIT", ["MIT"], True)] * 3 + [(None, [], None)] * 3
    )


def test_detects_notices_on_standalone_lines(spark):
    texts = [
        f"{corpus.very_long_text()}\n# SPDX-License-Identifier: GPL-2.0-or-later\nReleased under the MIT Licence.",
        "This page is distributed under a Creative Commons Attribution 4.0 International License",
        "This work is not licensed under the MIT License.",
    ]
    assert _scan_licenses(spark, texts + corpus.EDGE_CASE_TEXTS) == [
        (None, ["GPL-2.0", "MIT"], False),
        ("CC-BY-4.0", ["CC-BY-4.0"], True),
        *[(None, [], None)] * (1 + len(corpus.EDGE_CASE_TEXTS)),
    ]


def test_custom_licenses_with_ties_nulls_and_duplicate_rows(spark):
    license_rows = [
        ("B", True, "Do as you like."),
        ("A", False, "do as you LIKE"),
        ("C", True, ""),
        (None, True, "x"),
    ]
    licenses_df = spark.createDataFrame(
        [*license_rows, ("D", None, None)],
        "license_id string, permissive boolean, text string",
    )
    documents_df = corpus.table(
        spark, "documents", [(None, "Do as you like"), (None, "x"), (1, "")] * 2
    )
    assert to_sorted_tuples(scan_licenses(documents_df, licenses_df)) == [
        (None, None, [], None),
        (None, "A", ["A", "B"], False),
        (1, None, [], None),
    ]


def test_detects_notices_in_sample_data(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                name
                for line, name in notices.items()
                if line in row["text"].split("\n")
            ),
        )
        for row in corpus.stored(sample_dir, "documents")
    ]
    assert to_sorted_tuples(
        jobs.document_licenses(spark, sample_dir)["doc_id", "licenses"]
    ) == sorted(expected)
    assert {name for _, name in expected} >= set(notices.values())
