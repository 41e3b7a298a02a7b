"""Test that high-cardinality aggregations scale their task count with input size to keep rows per task bounded."""

import re

import pytest

from snapshot_lake.operators import (
    class_reports,
    membership,
    restatements,
    skew,
    timeliness,
    weights,
)
from tests.support import create_raw_df, raw_row
from tests.test_plans import get_executed_plan, settings

ROW_COUNT = 600


@pytest.fixture
def raw(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    return create_raw_df(
        spark,
        [
            raw_row(date=f"2025070{i % 3 + 1}", codigo=f"T{i // 3}")
            for i in range(ROW_COUNT)
        ],
    )


def count_first_aggregation_tasks(df):
    """Return the task count of the first aggregation by ticker, or None if it runs in a scan or join stage."""
    plan = get_executed_plan(df)
    upstream_plan = plan[
        [*re.finditer(r"Aggregate\(keys?=\[[^\]]*codigo", plan)][-1].end() :
    ]
    upstream_node = re.search(r"Exchange.*|Join|Scan", upstream_plan)[0]
    return (
        int(count_match[1])
        if (count_match := re.search(r"(\d+)\), REPARTITION_BY_NUM", upstream_node))
        else None
    )


def test_turnover_scales_task_count(raw):
    assert count_first_aggregation_tasks(membership.index_turnover(raw)) == ROW_COUNT


def test_membership_changes_scale_task_count(raw):
    assert (
        count_first_aggregation_tasks(membership.membership_changes(raw)) == ROW_COUNT
    )


@pytest.mark.parametrize(
    "analysis", [membership.membership_changes, membership.index_turnover]
)
def test_snapshot_join_uses_shuffled_hash_join_when_broadcast_is_disabled(
    spark, raw, analysis
):
    with settings(spark, autoBroadcastJoinThreshold=-1):
        plan = get_executed_plan(analysis(raw))
    assert (
        re.search("ShuffledHashJoin .*BuildRight", plan) and "SortMergeJoin" not in plan
    )


def test_stale_snapshot_detection_scales_task_count(raw):
    assert (
        count_first_aggregation_tasks(timeliness.find_stale_snapshots(raw))
        == ROW_COUNT // 2
    )


def test_ticker_count_changes_scale_task_count(raw):
    assert (
        count_first_aggregation_tasks(restatements.compute_ticker_count_changes(raw))
        == ROW_COUNT // 2
    )


def test_class_rollup_scales_task_count_and_avoids_expand(raw):
    rollup_df = class_reports.build_class_rollup(raw)
    assert count_first_aggregation_tasks(
        rollup_df
    ) == ROW_COUNT // 2 and "Expand" not in get_executed_plan(rollup_df)


def test_quantity_changes_scale_task_count(raw):
    assert (
        count_first_aggregation_tasks(membership.find_quantity_changes(raw))
        == ROW_COUNT // 2
    )


def test_rolling_weights_scale_task_count(raw):
    assert (
        count_first_aggregation_tasks(weights.compute_rolling_weights(raw))
        == ROW_COUNT // 2
    )
