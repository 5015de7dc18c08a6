"""Tests that models recover known patterns in synthetic data without leaking held-out rows into training."""

import math
import random

import numpy as np
import pytest

from shelfscout.learning.categories import predict_category
from shelfscout.learning.churn import churn_propensity
from shelfscout.learning.demand import forecast_demand
from shelfscout.learning.embeddings import (
    KEYWORD_BOOST,
    TextModel,
    embed_descriptions,
    build_product_texts,
    search_by_text,
)
from shelfscout.learning.evaluation import area_under_roc
from shelfscout.learning.prices import predict_fair_price
from shelfscout.learning.segments import product_clusters
from shelfscout.plans.sourcing import margin_at_risk
from shelfscout.plans.staging import stage_products
from shelfscout.queries import inputs
from shelfscout.queries.discovery import FORECAST_CUTOFF
from shelfscout.queries.index import QUERIES
from shelfscout.session import run_concurrently
from shelfscout.sources.scratch import materialize
from shelfscout.sources.tables import read_table, small_table
from tests.support import timestamp_at, by_key, listing, make_snapshot, table

# Typical price in rupees and listing vocabulary for each category.
TOPICS = {
    "Audio": (4000, ["speaker", "bass", "loud", "stereo", "woofer", "sound"]),
    "Garden": (700, ["hose", "soil", "seeds", "rake", "lawn", "bloom"]),
    "Office": (90, ["pen", "paper", "staple", "folder", "ink", "clip"]),
}
MODEL_QUERIES = [
    "embed_descriptions",
    "search_by_text",
    "product_clusters",
    "churn_propensity",
    "margin_at_risk",
    "forecast_demand",
    "predict_category",
    "predict_fair_price",
]


def run_model_on_both(spark, model_fn, first_input, second_input):
    return run_concurrently(
        spark, lambda: model_fn(first_input), lambda: model_fn(second_input)
    )


def product_id(index):
    """Return a product ID. Every fourth ID ends in a digit, which puts it in the holdout set."""
    return f"p{index}{'x' if index % 4 else '0'}"


def make_catalog_rows(holdout_overrides=None):
    rng, rows = random.Random(8), []
    for i in range(600):
        category = rng.choice(list(TOPICS))
        price, words = TOPICS[category]
        values = {
            "category": category,
            "product_name": " ".join(["New", *rng.sample(words, 2)]),
            "about_product": f"<b>Great</b> {'|'.join(rng.sample(words, 3))}",
            "discounted_price": f"₹{price * rng.lognormvariate(0, 0.1):.0f}",
            "rating": f"{rng.uniform(1, 5):.1f}",
            "rating_count": str(int(rng.lognormvariate(4, 2))),
        }
        rows.append(
            listing(
                product_id(i), **values | ({} if i % 4 else holdout_overrides or {})
            )
        )
    invalid_rows = [
        listing(None),
        listing(
            "blank",
            product_name=None,
            category=None,
            rating="n/a",
            discounted_price="₹0",
        ),
    ]
    return rows + invalid_rows + rows[:20]


def test_predicts_category_without_label_leakage(spark):
    def predict(rows):
        raw_df = table(spark, "raw_listings", rows)
        return predict_category(stage_products(raw_df), raw_df)

    result, mislabeled = run_model_on_both(
        spark, predict, make_catalog_rows(), make_catalog_rows({"category": "Wrong"})
    )
    rows, mislabeled = by_key(result.rows), by_key(mislabeled.rows)
    assert len(rows) == 151
    assert result.quality == {"products": 150, "accuracy": 1.0}
    assert rows["blank"].predicted_category in TOPICS
    assert all(
        mislabeled[key].predicted_category == row.predicted_category
        for key, row in rows.items()
    )


def test_predicts_fair_price_without_label_leakage(spark):
    def predict(rows):
        return predict_fair_price(stage_products(table(spark, "raw_listings", rows)))

    result, mislabeled = run_model_on_both(
        spark,
        predict,
        make_catalog_rows(),
        make_catalog_rows({"discounted_price": "₹1"}),
    )
    rows, mislabeled = by_key(result.rows), by_key(mislabeled.rows)
    errors = [
        abs(math.log(float(row.discounted_price_usd) / row.fair_price))
        for row in rows.values()
        if row.held_out
    ]
    assert len(rows) == 600
    assert result.quality["mean_absolute_log_error"] == pytest.approx(np.mean(errors))
    assert np.mean(errors) < 0.15 * result.quality["median_price_log_error"]
    assert all(
        mislabeled[key].fair_price == pytest.approx(row.fair_price)
        for key, row in rows.items()
    )


def test_clusters_are_compact_and_deterministic(spark):
    staged_df = stage_products(table(spark, "raw_listings", make_catalog_rows()))
    clusters, repartitioned_clusters = map(
        by_key,
        run_model_on_both(spark, product_clusters, staged_df, staged_df.repartition(5)),
    )
    products = by_key(staged_df)
    features = [
        (row.rating, row.rating_count, row.discounted_price_usd)
        for row in map(products.get, clusters)
    ]
    points = np.array(features, float)
    points[:, 1:] = np.log1p(points[:, 1:])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster_id for row in clusters.values()])
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(5)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(labels))]

    assert len(clusters) == 600
    assert [row.centre_distance for row in clusters.values()] == pytest.approx(
        assigned_distances
    )
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-9) >= 0.98
    assert (assigned_distances**2).sum() <= 0.55 * (points**2).sum()
    assert all(
        repartitioned_clusters[key].cluster_id == row.cluster_id
        for key, row in clusters.items()
    )


def test_predicts_churn_without_label_leakage(spark):
    rng, snapshots, labels = random.Random(9), [], []
    for i in range(400):
        churned = rng.random() < 0.3
        for day in range(10):
            status = (
                "out_of_stock" if rng.random() < (0.4 if churned else 0.1) else "active"
            )
            snapshot = make_snapshot(
                len(snapshots),
                product_id(i),
                timestamp_at(day),
                discounted_price=rng.choice(["₹800", None]),
            )
            snapshots.append(snapshot | {"status": status})
        labels.append({"product_id": product_id(i), "churned": int(churned)})
    snapshots_df = table(
        spark,
        "listing_snapshots",
        [
            *snapshots,
            *snapshots[:50],
            make_snapshot(-1, "odd", None),
            make_snapshot(-2, None, timestamp_at()),
        ],
    )

    def predict(outcomes):
        return churn_propensity(
            snapshots_df, table(spark, "listing_outcomes", outcomes)
        )

    holdout_churned_labels = [
        label if i % 4 else label | {"churned": 1} for i, label in enumerate(labels)
    ]
    result, mislabeled = run_model_on_both(
        spark, predict, labels, holdout_churned_labels
    )
    rows, mislabeled = by_key(result.rows), by_key(mislabeled.rows)
    assert len(rows) == 401
    assert 0 <= rows["odd"].churn_probability <= 1
    assert result.quality["area_under_roc"] > 0.85
    assert result.quality["mean_probability"] == pytest.approx(
        result.quality["churn_rate"], abs=0.07
    )
    assert all(
        mislabeled[key].churn_probability == pytest.approx(row.churn_probability)
        for key, row in rows.items()
    )


def test_margin_at_risk_includes_only_scored_snipes_and_gems_with_a_margin(
    spark, example_report
):
    churn_probabilities = [
        ("a1", 0.25),
        ("a2", 0.5),
        ("a4", 0.9),
        ("u1", 0.9),
        ("unlisted", 0.9),
    ]
    at_risk_df = margin_at_risk(
        example_report,
        small_table(
            spark, churn_probabilities, "product_id string, churn_probability double"
        ),
    )
    assert dict(at_risk_df.select("product_id", "margin_at_risk").collect()) == {
        "a1": 3.0,
        "a2": 2.0,
    }


def test_area_under_roc_counts_ties_as_half(spark):
    df = small_table(
        spark,
        [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1), (0.3, None)],
        "score double, label int",
    )
    assert area_under_roc(df, "score", "label") == 3.5 / 4
    assert area_under_roc(df.filter("label = 1"), "score", "label") is None


def test_demand_forecast_uses_only_data_before_cutoff(spark):
    count_fns = {
        "steady": lambda day: 100 + 5 * day,
        "jumps later": lambda day: 100 + 5 * day + (2800 if day >= 28 else 0),
        "falling": lambda day: 1000 - day,
        "ends": lambda day: 100 + 2 * day if day < 30 else 0,
        "too new": lambda day: 100 if day > 24 else 0,
    }
    observations = [
        (key, day, count_fn(day))
        for key, count_fn in count_fns.items()
        for day in range(70)
    ]
    rows = [
        make_snapshot(i, key, timestamp_at(day), rating_count=str(count))
        for i, (key, day, count) in enumerate(observations)
    ]
    result = forecast_demand(
        table(spark, "listing_snapshots", rows + rows[:9]), cutoff=timestamp_at(28)
    )
    assert {key: row[1:] for key, row in by_key(result.rows).items()} == {
        "steady": pytest.approx((5, 5)),
        "jumps later": pytest.approx((5, 105)),
        "falling": pytest.approx((0, -1)),
        "ends": (pytest.approx(2), None),
    }
    assert result.quality["mean_absolute_error"] == pytest.approx(101 / 3)


def test_embeddings_cluster_by_topic_and_do_not_truncate_text(spark):
    rows = [
        *make_catalog_rows(),
        listing(
            "long", product_name=None, about_product="unheard " * 5000 + "rake lawn"
        ),
    ]
    embeddings = by_key(embed_descriptions(table(spark, "raw_listings", rows)))
    assert len(embeddings) == 602
    assert not any(embeddings["blank"].embedding)

    vectors = np.array([embeddings[row["product_id"]].embedding for row in rows[:600]])
    topics = np.array([row["category"] for row in rows[:600]])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    assert (
        topics[(vectors @ vectors.T - 2 * np.eye(600)).argmax(axis=1)] == topics
    ).all()
    assert topics[(vectors @ embeddings["long"].embedding).argmax()] == "Garden"


def test_text_search_returns_relevant_products(spark):
    queries = [
        {"query_id": 1, "query_text": "LOUD woofer!"},
        {"query_id": 2, "query_text": "no known word"},
    ]
    results = search_by_text(
        table(spark, "raw_listings", make_catalog_rows()),
        table(spark, "vector_queries", queries),
    ).collect()
    assert sorted(row[:2] for row in results) == [(1, rank) for rank in range(1, 11)]
    assert all(
        set(row.product_name.split()) & set(TOPICS["Audio"][1]) for row in results
    )


def test_text_search_scores_every_product_matching_a_frequent_term(spark):
    rows = make_catalog_rows()[:120]
    for word, matches in (("acme", rows[:29]), ("zx9", rows[29:43])):
        for row in matches:
            row["product_name"] += f" {word}"
    # The only product matching both the brand and the model has the ID that sorts last.
    raw_df = table(
        spark,
        "raw_listings",
        [*rows, listing("zz", product_name="acme zx9 rake lawn hose pen")],
    )
    query_texts = {1: "acme zx9", 2: "acme loud", 3: "zx9 pen soil"}
    queries_df = table(
        spark,
        "vector_queries",
        [{"query_id": key, "query_text": text} for key, text in query_texts.items()],
    )
    results = search_by_text(raw_df, queries_df).orderBy("result_rank").collect()

    texts_df = build_product_texts(raw_df)
    model = TextModel.fit(texts_df)
    words_by_product = {
        row.product_id: set(row.words.split()) for row in texts_df.collect()
    }
    products = by_key(model.embed(texts_df))
    for query in model.embed(
        small_table(spark, [*query_texts.items()], "id long, words string")
    ).collect():
        scores = {
            key: np.dot(row.embedding, query.embedding) for key, row in products.items()
        }
        for word in query_texts[query.id].split():
            matches = [key for key in words_by_product if word in words_by_product[key]]
            scores |= {
                key: scores[key] + KEYWORD_BOOST / len(matches) for key in matches
            }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [
            scores[row.product_id] for row in results if row.query_id == query.id
        ] == pytest.approx(top_scores, abs=1e-5)
    assert (1, 1, "zz") in [row[:3] for row in results]


def test_large_vocabulary_is_not_truncated(spark):
    rows = [
        listing(f"p{i}", product_name=" ".join(f"w{i}x{j}" for j in range(20)))
        for i in range(6000)
    ]
    raw_df = table(spark, "raw_listings", rows)
    queries = [{"query_id": key, "query_text": f"W{key}x7"} for key in (3, 5999)]
    assert (
        embed_descriptions(raw_df)
        .filter("NOT exists(embedding, value -> value <> 0)")
        .isEmpty()
    )
    top_results_df = search_by_text(
        raw_df, table(spark, "vector_queries", queries)
    ).filter("result_rank = 1")
    assert sorted(top_results_df.select("query_id", "product_id").collect()) == [
        (3, "p3"),
        (5999, "p5999"),
    ]


def test_models_meet_accuracy_thresholds_on_realistic_data(
    spark, sample_dir, data_root
):
    raw_df = inputs.raw_listings(spark, sample_dir)
    staged_df = materialize(inputs.load_staged_products(spark, sample_dir))
    large_dir = str(data_root / "sf0.1")
    snapshots_df = inputs.read_snapshots(spark, large_dir)
    price_metrics, category_metrics, churn_metrics, demand_metrics = run_concurrently(
        spark,
        lambda: predict_fair_price(staged_df).quality,
        lambda: predict_category(staged_df, raw_df).quality,
        lambda: churn_propensity(
            snapshots_df, read_table(spark, large_dir, "listing_outcomes")
        ).quality,
        lambda: forecast_demand(snapshots_df, FORECAST_CUTOFF).quality,
    )
    assert category_metrics["accuracy"] >= 0.7
    assert churn_metrics["area_under_roc"] >= 0.7
    assert churn_metrics["mean_probability"] == pytest.approx(
        churn_metrics["churn_rate"], abs=0.07
    )
    assert (
        demand_metrics["mean_absolute_error"]
        <= 0.35 * demand_metrics["mean_absolute_gain"]
    )
    assert (
        price_metrics["mean_absolute_log_error"]
        <= 0.65 * price_metrics["median_price_log_error"]
    )


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_queries_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    rows, empty_result = run_model_on_both(
        spark,
        lambda data_dir: QUERIES[name](spark, data_dir).collect(),
        awkward_dir,
        empty_dir,
    )
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert not empty_result
