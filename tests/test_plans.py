"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest

from eventboard.plans import incidents, ridership, stations, transit


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    incidents.call_type_counts, incidents.described_calls, incidents.hourly_call_counts,
    incidents.disposition_mix_by_type, transit.status_board, transit.turnstile_summary,
    transit.entries_by_weather, ridership.expected_station_entries, stations.station_table,
])
def test_no_python_in_hot_path(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_type_folding_runs_on_distinct_spellings_only(spark, small_dir):
    text = plan_text(incidents.normalized_type_counts(spark, small_dir))
    assert "ArrowEvalPython" in text
    # The Python step sits above the aggregation by raw spelling, not on messages.
    below_python = text[text.index("ArrowEvalPython"):]
    assert "HashAggregate" in below_python or "SortAggregate" in below_python


def test_code_table_is_broadcast(spark, small_dir):
    text = plan_text(incidents.described_calls(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_topic_filter_reaches_the_scan(spark, small_dir):
    df = transit.turnstiles(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,transit.turnstiles)]" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(incidents.call_type_counts(spark, small_dir))
    assert "kafka_ts" not in text.split("ReadSchema:")[1].split("\n")[0]


def final_plan_text(df) -> str:
    """The plan as run: after execution, without the initial plan AQE also prints."""
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


def test_each_payload_is_parsed_and_checked_once(spark, small_dir):
    # The count table feeds both sides of the rank join; its shuffle is reused, not recomputed.
    text = final_plan_text(incidents.call_type_counts(spark, small_dir))
    assert text.count("from_json(") == 1 and "ReusedExchange" in text
    assert text.count("StartsWith(trim(") == 1
    arrivals = final_plan_text(transit.platform_occupancy(spark, small_dir))
    assert arrivals.count("parseJson(concat([, value") == 1
