"""Tests for the wildcard automaton against a regex reference implementation. All URLs are synthetic."""

import random
import re
from itertools import product

import pytest

from flowcast.llm import jobs
from flowcast.llm.url_filter import ALLOW, BLOCK, Rule, compile_rules, classify_urls
from tests.comparison import records, to_sorted_tuples
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side


def _matches_pattern(pattern, host, path):
    host_regex, slash, path_regex = (
        pattern.replace(".", r"\.").replace("?", ".").replace("*", ".*").partition("/")
    )
    return re.fullmatch(rf".*\.{host_regex}", f".{host}") and re.match(
        slash + path_regex, path
    )


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    corpus.assert_matches_sql(
        jobs.url_verdicts(spark, sample_dir), "url_verdicts", sample_dir
    )


def test_edge_case_verdicts_match_reference_sql(spark, tmp_path):
    hosts = [
        "",
        *"com WWW.Example.COM a.www.example.com notexample.com x.net net.org É.net a.com:80".split(),
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/\n",
        "?u=http://a.com/",
        "#/en/",
        "/x.net/fr/",
        "/fr/" + "x" * 10**6,
    ]
    urls = [
        *corpus.EDGE_CASE_TEXTS,
        "example.com/en/",
        *(f"ht\ntp://{host}{path}" for host, path in product(hosts, paths)),
    ]
    data_dir = corpus.write_data_dir(spark, tmp_path, pages=list(enumerate(urls)))
    corpus.assert_matches_sql(
        jobs.url_verdicts(spark, data_dir), "url_verdicts", data_dir
    )


def test_large_wildcard_rule_set_matches_regex_reference(spark):
    rng = random.Random(11)

    def generate_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    patterns = [
        generate_string("aab.é*?", 5)
        + rng.choice(["", "/" + generate_string("ab/临*?", 6)])
        for _ in range(150)
    ]
    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), pattern)
        for pattern in [*patterns, *patterns[:40], "a/" + "b" * 150]
    ]
    urls = [
        f"x://{generate_string('aab.é', 7)}/{generate_string('ab/.临', 9)}"
        for _ in range(600)
    ] + ["x://a/" + "b" * n for n in (149, 150)]
    actual = records(
        classify_urls(
            corpus.table(spark, "pages", [(None, url) for url in urls * 2]), rules
        )
    )
    assert len(actual) == 2 * len(urls) and len(compile_rules(rules).initial) > 10
    for row in actual:
        matching_rules = [
            rule
            for rule in rules
            if _matches_pattern(rule.pattern, row["host"], row["path"])
        ]
        expected = min(
            matching_rules,
            key=lambda rule: (-len(rule.pattern), rule.verdict == ALLOW, rule),
            default=(ALLOW, None),
        )
        assert (row["verdict"], row["rule"]) == expected


def test_uses_default_verdict_without_rules(spark):
    classified_df = classify_urls(
        corpus.table(spark, "pages", [(1, "http://a.com/")]), [], default=BLOCK
    )
    assert to_sorted_tuples(classified_df["host", "path", "rule", "verdict"]) == [
        ("a.com", "/", None, BLOCK)
    ]


@pytest.mark.parametrize(
    "rule",
    [("deny", "a.com/"), (BLOCK, "a.com/#top"), (BLOCK, "a" * 2**20)],
    ids=range(3),
)
def test_rejects_invalid_and_oversized_rules(rule):
    with pytest.raises(ValueError):
        compile_rules([rule])
