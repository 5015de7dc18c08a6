"""Tests for the large-input code paths of the skew-safe operators, checked against plain Python."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import pairwise
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfscout.operators import components, ordering
from shelfscout.operators.joins import join_lookup, join_salted
from shelfscout.operators.timelines import SlicedTimeline, Timeline
from shelfscout.plans import trimming
from shelfscout.sources import scratch
from shelfscout.sources.tables import small_table
from tests.support import assert_same_rows, timestamp_at, by_key


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(0, 300, numPartitions=6).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 70), 1) AS key"
    )
    lookup_df = spark.range(0, 50).selectExpr("nullif(id, 1) AS key", "id * 2 AS value")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(join_lookup(df, lookup_df, ["key"], how), expected_df)


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 8000, numPartitions=8).selectExpr("id div 8000 AS key")
    joined_df = join_salted(df, spark.range(3).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 4000


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(0, 5000, numPartitions=5).withColumn(
        "group", F.expr("if(id % 3 = 0, 0, id % 11)")
    )
    numbered_rows = ordering.number_rows(
        df, [F.desc("group"), F.asc("id")], "position"
    ).collect()
    assert [
        row.position
        for row in sorted(numbered_rows, key=lambda row: (-row.group, row.id))
    ] == list(range(1, 5001))


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        size: [
            Decimal(rng.choice([5, 5, rng.randrange(-(10**9), 10**9)])) / 10_000
            for _ in range(size)
        ]
        for size in (0, 1, 2, 7, 300)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = ordering.compute_exact_medians(
        small_table(spark, rows, "size int, value decimal(13,4)"), ["size"], ["value"]
    )
    assert dict(medians_df.collect()) == {
        size: statistics.median(values) if values else None
        for size, values in groups.items()
    }


def test_sliced_timeline_matches_unsliced_timeline(spark):
    rng = random.Random(4)
    events = [
        (rng.choice("aaab"), timestamp_at(hours=rng.choice([0, rng.random() * 9])), i)
        for i in range(150)
    ]
    df = small_table(spark, events, "key string, time timestamp, number int")

    def compute_window_columns(timeline):
        lag_lead_df = timeline.with_next(
            timeline.with_previous(df, "previous", "number"), "next", "number"
        )
        numbered_df = timeline.with_position(lag_lead_df, "position")
        return numbered_df.selectExpr(
            "number", "previous.number AS before", "next.number AS after", "position"
        )

    assert_same_rows(
        *(
            compute_window_columns(timeline_cls("key", "time", "number"))
            for timeline_cls in (SlicedTimeline, Timeline)
        )
    )


@pytest.mark.parametrize("edges_in_one_task", [10_000, 40])
def test_connected_components_of_chain_star_and_pair(
    spark, monkeypatch, edges_in_one_task
):
    monkeypatch.setattr(components, "MAX_ROWS_IN_ONE_TASK", edges_in_one_task)
    edges = [
        *pairwise(range(1000, 1400)),
        *[(2000, leaf) for leaf in range(2000, 2200)],
        (3000, 3001),
        (3001, 3000),
    ]
    component_by_node = dict(
        components.connected_components(
            small_table(spark, edges, "a int, b int")
        ).collect()
    )
    assert sorted(Counter(component_by_node.values()).values()) == [2, 200, 400]
    assert all(
        node // 1000 == component // 1000
        for node, component in component_by_node.items()
    )


@pytest.mark.parametrize("prices_in_one_task", [10_000, 0])
def test_outlier_trimming_iterates_until_convergence(
    spark, monkeypatch, prices_in_one_task
):
    monkeypatch.setattr(trimming, "MAX_PRICES_IN_ONE_TASK", prices_in_one_task)
    prices_by_category = {
        "tail": [*range(100), 400, 3000, 90_000, -50_000],
        "on the limit": [0] * 16 + [17],
        "past the limit": [0] * 17 + [18],
        "single": [5],
    }
    rows = [
        (name, Decimal(price))
        for name, prices in prices_by_category.items()
        for price in prices
    ] + [("unpriced", None)]
    products_df = small_table(
        spark, rows, "primary_category string, discounted_price decimal(13,4)"
    )
    benchmarks = by_key(
        trimming.compute_trimmed_benchmarks(products_df), "primary_category"
    )
    assert {name: (row.kept_count, row.rounds) for name, row in benchmarks.items()} == {
        "tail": (100, 3),
        "on the limit": (17, 0),
        "past the limit": (17, 1),
        "single": (1, 0),
    }
    assert math.isclose(benchmarks["tail"].trimmed_mean, 49.5)


def test_materialize_writes_to_shared_session_folder(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    shared_folder = (
        spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(file).path.startswith(urlparse(shared_folder).path) for file in files
    )
