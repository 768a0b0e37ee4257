"""URL filter tests. All URLs in this module are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import expr

from careerlake.llm import jobs, url_filter
from tests.llm.support import table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    frame,
    read_input,
    collect_tuples,
)

LABELS_SCHEMA = "url string, blocked boolean"


def labelled_urls(seed: int, count: int) -> list[tuple]:
    """Generate (url, blocked) pairs. Blocked URLs have a hex host, .top TLD or many parameters."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices("aeinorst", k=rng.randint(3, 9)))

    def random_url(category: int) -> str:
        host = f"{rng.getrandbits(48):x}" if category == 0 else random_word()
        tld = "top" if category == 1 else rng.choice(["com", "org"])
        num_params = rng.randint(5, 8) if category == 2 else rng.randint(0, 2)
        query = "&".join(f"{random_word()}=1" for _ in range(num_params))
        return f"https://{host}.example.{tld}/{random_word()}?{query}"

    return [
        (random_url(category), category < 3)
        for category in rng.choices(range(9), k=count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*labelled_urls(0, 3000), (None, True), ("http://a.example.com/", None)]
    return url_filter.fit_url_model(
        frame(spark, LABELS_SCHEMA, rows * 2), max_per_label=600, trees=8
    )


def test_model_classifies_held_out_urls(spark, model):
    held_out = labelled_urls(1, 1000)
    pages_df = table(
        spark, "pages", [(page_id, url) for page_id, (url, _) in enumerate(held_out)]
    )
    verdicts = collect_tuples(
        url_filter.classify_urls(pages_df, model, {}).select("page_id", "verdict")
    )
    assert (
        sum(
            (verdict == "block") == held_out[page_id][1]
            for page_id, verdict in verdicts
        )
        >= 980
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    cases = {
        "http://A.Example.NET/en/X?q#f": ("a.example.net", "/en/X", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "x://net/": ("net", "/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?a=/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://ÉX.org/fr/#://a": ("Éx.org", "/fr/", "org/fr/"),
        "http://example.com/de": ("example.com", "/de", None),
        "a/b://example.com/de/\n": ("example.com", "/de/\n", "example.com/de/"),
        "://planet/" + "long/" * 20_000: ("planet", "/" + "long/" * 20_000, None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    page_ids = [None, *range(len(cases) - 1)]
    pages_df = table(spark, "pages", list(zip(page_ids, cases)) * 2)
    result_df = url_filter.classify_urls(pages_df, model, jobs.URL_RULES)
    expected = [
        (page_id, *parts) for page_id, parts in zip(page_ids, cases.values())
    ] * 2
    assert_same_rows(result_df.select("page_id", "host", "path", "rule"), expected)
    for row in collect_dicts(result_df):
        model_verdict = "block" if row["block_probability"] > 0.5 else "allow"
        assert row["verdict"] == jobs.URL_RULES.get(row["rule"], model_verdict)


def test_entropy_is_in_bits_per_character(spark):
    urls_df = frame(spark, "url string", [("",), ("aaaa",), ("ab😀😀",), ("abcd",)])
    result_df = urls_df.select(expr(url_filter.FEATURES["url_entropy"]))
    assert_same_rows(result_df, [(0.0,), (0.0,), (1.5,), (2.0,)])


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([("http://a/", True)], "block")]
)
def test_empty_or_single_class_labels_produce_constant_verdict(spark, labels, verdict):
    model = url_filter.fit_url_model(frame(spark, LABELS_SCHEMA, labels))
    result_df = url_filter.classify_urls(
        table(spark, "pages", [(1, "http://b/")]), model, {}
    )
    assert collect_tuples(result_df.select("verdict")) == [(verdict,)]


def test_blocks_spam_hosts_when_no_rule_matches(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    rows = collect_dicts(jobs.url_verdicts(spark, input_dir))
    assert len(rows) == len(read_input(input_dir, "pages"))
    unmatched_rows = [row for row in rows if row["rule"] is None]
    is_spam = [
        bool(re.search("casino|bets|ads-|spam|pills", row["host"]))
        for row in unmatched_rows
    ]
    assert (
        any(is_spam)
        and [row["verdict"] == "block" for row in unmatched_rows] == is_spam
    )
