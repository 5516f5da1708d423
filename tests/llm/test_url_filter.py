"""All URLs in these tests are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from gaugeline.llm.url_filter import UrlRule, classify_urls, train_url_model
from tests.llm.corpus import generate_text, table, with_clashing_columns

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
]


def create_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def create_labelled_urls_df(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def address(seed):
    """Generate a (url, is_blocked) pair. One in five URLs has a spam keyword in its host or path."""
    rng = random.Random(seed)
    parts = [
        generate_text(seed, 1).strip("."),
        generate_text(seed + 10**6, 1).strip("."),
    ]
    if is_blocked := seed % 5 == 0:
        parts[rng.randrange(2)] += rng.choice(["-casino", "pills", "-betting"])
    return (
        f"https://{parts[0]}.example.org/{parts[1]}/{rng.randrange(9999)}",
        is_blocked,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_labelled_urls_df(
            spark, [*map(address, range(1500)), (None, True), ("x", None)]
        ),
        max_per_class=400,
    )


def test_classifies_held_out_urls_accurately(spark, model):
    rows = classify_urls(
        create_pages_df(
            spark, [(seed, address(seed)[0]) for seed in range(5000, 6000)]
        ),
        model,
    ).collect()
    assert (
        sum((row.verdict == "block") == address(row.page_id)[1] for row in rows) >= 985
    )


def test_longest_matching_rule_overrides_shorter_rules_and_model(spark, model):
    cases = {
        "http://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://ka-casino.example.com/EN/pills": (
            "ka-casino.example.com",
            "/EN/pills",
            "com/",
            "allow",
        ),
        "http://ka-casino.example.net/es": (
            "ka-casino.example.net",
            "/es",
            None,
            "block",
        ),
        "a://net/es/?u=http://b.com/": ("net", "/es/", "net/es/", "block"),
        "http://É.com?/": ("É.com", "", None, "allow"),
        "http://a.com:80/\n": ("a.com:80", "/\n", None, "allow"),
    }
    rows = sorted(
        classify_urls(create_pages_df(spark, enumerate(cases)), model, RULES).collect()
    )
    assert [row[1:5] for row in rows] == list(cases.values())


def test_handles_null_malformed_duplicate_and_long_urls(spark, model):
    long_path = "/" + "kalo" * 100_000
    edge_cases_df = create_pages_df(
        spark,
        [
            (1, None),
            (2, ""),
            (2, ""),
            (None, "example.com/en/"),
            (3, "://"),
            (4, f"x://a{long_path}"),
        ],
    )
    rows = classify_urls(with_clashing_columns(edge_cases_df), model, RULES).collect()
    expected = [(page_id, "", "", None, "allow") for page_id in (1, 2, 2, None, 3)] + [
        (4, "a", long_path, None, "allow")
    ]
    assert Counter(row[:5] for row in rows) == Counter(expected)


def test_handles_empty_input_and_training_data(spark):
    untrained_model = train_url_model(create_labelled_urls_df(spark, []))
    assert (
        classify_urls(create_pages_df(spark, []), untrained_model, RULES).count() == 0
    )
    assert classify_urls(
        create_pages_df(spark, [(1, address(0)[0])]), untrained_model
    ).first()[4:] == ("allow", pytest.approx(0.05))
