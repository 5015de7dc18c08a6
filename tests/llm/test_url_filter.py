import random
import re

import numpy as np
from pyspark.sql import functions as F

from shelfscout.llm import queries
from shelfscout.llm.boosting import fit_trees
from shelfscout.llm.url_filter import (
    Rule,
    filter_urls,
    fit_url_model,
    match_rules,
    score_urls,
)
from shelfscout.sources.tables import small_table
from tests.llm.support import random_prose, with_conflicting_columns
from tests.support import by_key, physical_plan

# (url, host, path, rule, verdict); rule and verdict are None when no rule matches.
CASES = [
    (
        "https://WWW.Example.COM/en/A?x=/1#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("ftp://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
    ("http://example.net/fr", "example.net", "/fr", None, None),
    ("http://example.com?q=/en/", "example.com", "", None, None),
    ("http://É.example.com:80/en/", "É.example.com:80", "/en/", None, None),
    ("example.com/en/", "", "", None, None),
    (
        "http://" + "a." * 50_000 + "com/\n",
        "a." * 50_000 + "com",
        "/\n",
        "com/",
        "allow",
    ),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_rules_take_precedence_and_every_row_gets_a_verdict(spark):
    urls = small_table(
        spark,
        [(index, case[0]) for index, case in enumerate(CASES * 2)],
        "page_id int, url string",
    )
    verdicts = sorted(
        filter_urls(
            with_conflicting_columns(urls, "host", "verdict", "features", "suffix"),
            queries.URL_RULES,
        ).collect()
    )
    assert [
        (row.url, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in verdicts
    ] == CASES * 2
    assert all(
        row.verdict in ("allow", "block") and row.features == "mine" for row in verdicts
    )


def reference_url_match(url: str | None) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = (
        host.encode().lower().decode(),
        re.split("[?#]", after_scheme[len(host) :])[0],
    )
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "test", "/ab"),
        Rule("allow", "x.test"),
        Rule("block", "y.test"),
        Rule("allow", "y.test"),
    ]
    urls = small_table(
        spark, [(f"http://{name}.test/ab",) for name in "xyz"], "url string"
    )
    matched = match_rules(urls, rules).orderBy("url").select("rule", "rule_verdict")
    assert matched.collect() == [
        ("x.test/", "allow"),
        ("y.test/", "block"),
        ("test/ab", "block"),
    ]
    assert "Python" not in physical_plan(matched)


def test_host_labels_do_not_leak_into_features(spark):
    # Domains are labelled at random, so a model could only score well through label leakage.
    sites = {
        f"site{index:04d}.test": random.Random(index).random() < 0.5
        for index in range(600)
    }
    rows = [
        (f"http://{site}/{page}", blocked)
        for site, blocked in sites.items()
        for page in range(6)
    ]
    model = fit_url_model(small_table(spark, rows, "url string, blocked boolean"))
    assert model.suffixes.table.filter("suffix = 'domain:site0000.test'").count() == 4
    assert 0.35 < model.held_out_accuracy < 0.65


def test_held_out_accuracy_on_labelled_urls(spark):
    rng, rows = random.Random(7), []
    for index, name in enumerate(random_prose(1, 1_200)):
        tracker_url = f"http://{rng.getrandbits(40):x}.{name}.test/c?a={index}&b=2&c=3"
        tld = rng.choice(["test", "example", "invalid"])
        url_suffix = rng.choice(["", "?page=2", ".html"])
        article_url = f"https://{name}.{tld}/news/{index}{url_suffix}"
        rows.append(
            (
                index,
                *(
                    (tracker_url, True)
                    if index % 4 == 0
                    else (article_url, ".invalid" in article_url)
                ),
            )
        )
    urls = small_table(spark, rows, "number int, url string, blocked boolean")
    scored = score_urls(
        urls.filter("number >= 900"),
        fit_url_model(urls.filter("number < 900"), max_training_urls=400),
    )
    assert (
        scored.filter((F.col("block_probability") > 0.5) == F.col("blocked")).count()
        >= 0.98 * 300
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(2).uniform(size=(4_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        np.mean(
            (fit_trees(features[:3_000], labels[:3_000]).margins(features[3_000:]) > 0)
            == labels[3_000:]
        )
        > 0.97
    )


def test_defaults_to_allow_without_labels_and_handles_empty_input(spark):
    urls = small_table(spark, [("http://example.org/",)], "url string")
    assert [row.verdict for row in filter_urls(urls, queries.URL_RULES).collect()] == [
        "allow"
    ]
    assert filter_urls(urls.limit(0), queries.URL_RULES).collect() == []


def test_query_matches_reference_and_generalizes_to_held_out_hosts(
    spark, data_root, caplog
):
    caplog.set_level("INFO", "shelfscout")
    data_dir = str(data_root / "sf0.1")
    verdicts = by_key(queries.url_verdicts(spark, data_dir), "page_id")
    assert {
        page_id: (row.host, row.path, row.rule, row.rule and row.verdict)
        for page_id, row in verdicts.items()
    } == {
        page_id: reference_url_match(url)
        for page_id, url, _ in queries.read_table(spark, data_dir, "pages").collect()
    }
    matched = [row for row in verdicts.values() if row.rule]
    assert sum(
        (row.block_probability > 0.5) == (row.verdict == "block") for row in matched
    ) >= 0.95 * len(matched)
    assert float(re.search(r"right on ([\d.]+)%", caplog.text)[1]) >= 90
    assert {row.verdict for row in verdicts.values() if row.host.endswith(".org")} == {
        "allow"
    }
