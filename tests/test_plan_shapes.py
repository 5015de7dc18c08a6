"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from shelfscout.plans import dashboard, queue
from shelfscout.queries import inputs
from shelfscout.queries.index import QUERIES
from tests.support import physical_plan


def test_staging_shuffles_once_after_map_side_deduplication(spark, awkward_dir):
    plan = physical_plan(inputs.load_staged_products(spark, awkward_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "about_product" not in plan


def test_report_uses_broadcast_join_without_shuffle_or_sort(spark, awkward_dir):
    plan = physical_plan(inputs.load_report(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|Window|Sort", plan)


def test_large_dimension_and_fact_tables_are_joined_without_a_shuffle(
    spark, awkward_dir, as_if_large
):
    plan = physical_plan(QUERIES["join_star"](spark, awkward_dir))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_category_filter_is_pushed_down_to_report_scan(example_report):
    assert "EqualTo(primary_category,Home)" in physical_plan(
        dashboard.filter_products(example_report, "Home")
    )


def test_early_page_uses_top_k_and_full_queue_avoids_single_partition(example_report):
    assert "TakeOrderedAndProject" in physical_plan(
        queue.get_queue_page(example_report, 3)
    )
    assert "SinglePartition" not in physical_plan(
        queue.build_sourcing_queue(example_report)
    )


@pytest.mark.parametrize(
    "name",
    [
        "action_flags",
        "quality_report",
        "flag_share_pct",
        "duplicate_conflicts",
        "source_freshness",
    ],
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(spark, awkward_dir, name):
    plan = physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)
