"""Physical-plan checks that guard the scale properties of the batch jobs."""

from __future__ import annotations

import os

import pytest

from riverbed.plans import keyed, records, streams, text, user_code, windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow")

BATCH_QUERIES = {
    "word_count": text.word_count_query,
    "word_count_normalized": text.word_count_normalized_query,
    "long_words": text.long_words_query,
    "log_errors_per_minute": text.log_errors_per_minute_query,
    "group_order_amounts": keyed.group_order_amounts_query,
    "cogroup_user_values_orders": keyed.cogroup_user_values_orders_query,
    "latest_event_per_user": keyed.latest_event_per_user_query,
    "running_count_per_user": keyed.running_count_per_user_query,
    "first_delivery_per_click": keyed.first_delivery_per_click_query,
    "completed_order_totals": records.completed_order_totals_query,
    "order_category_enrich": records.order_category_enrich_query,
    "sensor_alert_counts": records.sensor_alert_counts_query,
    "user_session_counts": windows.user_session_counts_query,
    "click_sessions": windows.click_sessions_query,
    "user_window_counts_fan_out": windows.user_window_counts_fan_out_query,
    "stream_user_totals": streams.stream_user_totals_query,
    "stream_labelled_panes": streams.stream_labelled_panes_query,
}

def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_in_builtin_jobs(spark, root, name):
    plan = physical(BATCH_QUERIES[name](spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_user_code_runs_arrow_batched(spark, root):
    plan = physical(user_code.custom_keyed_reduce_query(spark, root))
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan and "BatchEvalPython" not in plan
    plan = physical(user_code.user_function_map_query(spark, root))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_scans_read_only_needed_columns(spark, root, name):
    plan = physical(BATCH_QUERIES[name](spark, root))
    for line in plan.splitlines():
        if "FileScan parquet" in line:
            cols = line.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
            assert len(cols) <= 5, line


@pytest.mark.parametrize("name", ["click_sessions", "running_count_per_user", "user_session_counts", "stream_user_totals"])
def test_no_single_partition_step_over_rows(spark, root, name):
    df = BATCH_QUERIES[name](spark, root)
    df.write.format("noop").mode("overwrite").save()
    plan = physical(df)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # Only per-bucket summaries may be gathered: the subtree must aggregate before it.
            subtree = "\n".join(lines[i + 1:i + 4])
            assert "Aggregate" in subtree, plan


def test_sessions_shuffle_rows_once(spark, root):
    plan = physical(windows.click_sessions_query(spark, root))
    assert plan.count("FileScan parquet") == 1
    assert physical(windows.user_window_counts_fan_out_query(spark, root)).count("FileScan parquet") == 1
    lines = physical(keyed.running_count_per_user_query(spark, root)).splitlines()
    top = next(i for i, line in enumerate(lines) if "Window" in line)
    join = next(i for i in range(top, len(lines)) if "Join" in lines[i])
    assert not any("Exchange" in line for line in lines[top:join]), "\n".join(lines)


def test_no_job_pairs_rows(spark, data_root):
    from riverbed.__main__ import jobs

    root = os.path.join(data_root, "sf0.001")
    for name, job in jobs().items():
        plan = physical(job(spark, root))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, plan)
