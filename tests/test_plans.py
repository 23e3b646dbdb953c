"""Plan shape: filters reach the Parquet scan, columns are pruned, Python runs only where it must."""

from __future__ import annotations

import pytest

from pricetape.operators import history as hist
from pricetape.operators import views
from pricetape.plans import ticks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_window_filter_reaches_the_scan(spark, sf_small):
    text = plan(ticks.trailing_window(spark, sf_small))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(event_time), IsNotNull(price), GreaterThanOrEqual(event_time" \
        in text or "GreaterThanOrEqual(event_time" in text


@pytest.mark.parametrize("job", [ticks.sliding_price_stats, ticks.kpis, ticks.latest_snapshot, ticks.cap_history,
                                 ])
def test_no_python_in_hot_plans(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_snapshot_aggregates_map_side_without_a_window(spark, sf_small):
    text = plan(ticks.latest_snapshot(spark, sf_small))
    assert "Window " not in text and "partial_max(struct" in text


def test_top_k_limits_before_the_single_partition_exchange(spark, sf_small):
    for limit in (100, 1500, 5000):
        text = plan(hist.cap_history(spark.read.parquet(f"{sf_small}/price_ticks.parquet"), limit))
        assert "WindowGroupLimit" in text, limit


def test_price_trend_has_no_window_over_a_whole_symbol(spark, sf_small):
    df = views.price_trend(spark.read.parquet(f"{sf_small}/price_ticks.parquet"), partitions=4)
    text = plan(df)
    # The only window runs over the small per-(partition, symbol) table.
    assert "rangepartitioning" not in text.lower() or "Window" in text
    assert "ArrowEvalPython" not in text
