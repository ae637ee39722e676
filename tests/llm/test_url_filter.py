"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.boosted_trees import BoostingParams, train_boosted_trees
from sparkmart.llm.queries import URL_RULES
from sparkmart.llm.url_filter import (
    apply_rules,
    filter_urls,
    lexical_features,
    train_url_model,
)
from tests.llm.corpus import generate_text
from tests.support import get_final_plan, sort_rows, collect_sorted_rows

LABELLED_SCHEMA = "url string, verdict string"


def labelled_url(seed):
    rng, (name, page) = random.Random(seed), generate_text(seed, 2).split()
    return [
        (f"https://{name}.example/{page}/{seed % 90}", "allow"),
        (f"https://www.{name}.example/{page}.html?page=2", "allow"),
        (f"https://{name}.example/{rng.getrandbits(90)}?a=1&b=2&c={seed}", "block"),
        (f"https://{name}.invalid/{page}/{seed % 90}", "block"),
    ][seed % 4]


def test_longest_matching_rule_takes_precedence(frame):
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://net/\nnext", "net", "/\nnext", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, None),
        ("http://É.org/fr/#a?b", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://planet/?u=http://a.net/", "planet", "/", None, None),
        ("http://a.net?q=/", "a.net", "", None, None),
        ("a.net/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = frame("url string, host int", *((case[0], 1) for case in cases))
    assert collect_sorted_rows(apply_rules(pages_df, URL_RULES)) == sort_rows(cases)


def test_computes_lexical_features(frame):
    url = "https://my-shop.example/a/12/b.html?x=1&y=22#z"
    char_probs = [count / len(url) for count in Counter(url).values()]
    entropy = -sum(prob * math.log2(prob) for prob in char_probs)
    features_df = frame("url string", (None,), (url,)).select(
        *lexical_features(F.col("url")).values()
    )
    expected = (len(url), 15, 2, 1, 3, 5 / len(url), pytest.approx(entropy), 2, 8)
    assert [tuple(row) for row in features_df.collect()] == [(0,) * 9, expected]


def test_decision_stump_leaf_values_match_newton_step(frame):
    labelled_rows = [(1, False), (2, False), (3, True), (None, True)]
    train_df = frame("x int, y boolean", *labelled_rows * 5, (1, None))
    params = BoostingParams(n_trees=1, depth=1, learning_rate=1)
    (tree,) = train_boosted_trees(train_df, ["x"], F.col("y"), params).trees
    assert tree.splits == {1: ("x", 2)}
    assert (tree.values[2], tree.values[3]) == pytest.approx((-5 / 3.5, 5 / 3.5))


def test_trees_learn_feature_interactions(spark):
    train_df = spark.range(400).selectExpr("id % 20 AS a", "id DIV 20 AS b")
    label = (F.col("a") > 6) != (F.col("b") > 12)
    model = train_boosted_trees(
        train_df, ["a", "b"], label, BoostingParams(n_trees=2, depth=2)
    )
    assert train_df.where((model.probability() > 0.5) != label).count() == 0


def test_classifies_held_out_urls_without_python_udfs_and_rules_override_model(frame):
    train_df = frame(
        LABELLED_SCHEMA, *map(labelled_url, range(400)), (None, "allow"), ("x", None)
    )
    model = train_url_model(train_df, BoostingParams(n_trees=3))
    held_out_df = frame(
        "url string, truth string", *map(labelled_url, range(1000, 1200))
    )
    predictions_df = filter_urls(held_out_df.repartition(2), URL_RULES, model)
    assert predictions_df.where("verdict = truth").count() >= 198
    assert not any(
        keyword in get_final_plan(predictions_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )

    edge_case_urls = [
        None,
        "",
        "://",
        "h://" + "é." * 50_000,
        f"https://a.org/fr/{'1' * 30}?a=1&b=2&c=3",
    ]
    pages_df = frame(
        "url string, length string, verdict int",
        *((url, "own", 1) for url in edge_case_urls * 2),
    )
    actual = filter_urls(pages_df, URL_RULES, model).collect()
    assert [row.length for row in actual] == ["own"] * 10
    assert {row.verdict for row in actual} <= {"allow", "block"}
    assert actual[-1].block_probability > 0.5 and actual[-1].verdict == "allow"


def test_empty_training_set_allows_all_urls(frame):
    model = train_url_model(frame(LABELLED_SCHEMA))
    assert (
        filter_urls(frame("url string", ("http://a.b/",)), [], model).first().verdict
        == "allow"
    )
    assert filter_urls(frame("url string"), URL_RULES, model).count() == 0


def test_rare_suffixes_keep_their_own_block_rate(frame):
    def make_url(n):
        return f"http://a.{chr(0x4E00 + n)}/"

    common_rows = [
        (make_url(n), verdict) for n in range(300) for verdict in ("allow", "block")
    ] * 2
    rare_rows = [(make_url(n), ("allow", "block")[n % 2]) for n in range(300, 400)]
    model = train_url_model(
        frame(LABELLED_SCHEMA, *common_rows, *rare_rows * 3),
        BoostingParams(n_trees=1, depth=2),
    )
    predictions_df = filter_urls(
        frame(LABELLED_SCHEMA, *rare_rows).drop("verdict"), [], model
    )
    assert collect_sorted_rows(predictions_df, "url", "verdict") == sort_rows(rare_rows)
