"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql.functions import least, lit

from marketscreen.operators import bars, comovement
from marketscreen.operators.joins import salted_join
from marketscreen.plans import history, ingestion, rankings, screens, statistics


@pytest.fixture
def plan_of(spark, small_data, capsys):
    """Return a helper that captures a query's physical plan with auto broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def explain_query(query):
        query(session, small_data).explain()
        return capsys.readouterr().out

    return explain_query


def test_leaderboard_pushes_down_time_filter_and_shuffles_once(plan_of):
    plan = plan_of(rankings.volume_leaderboard)
    assert (
        "GreaterThanOrEqual(close_time," in plan
        and "LessThanOrEqual(close_time," in plan
    )
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_decode_klines_parses_payload_once_without_shuffle(plan_of):
    plan = plan_of(ingestion.decode_klines)
    assert plan.count("from_json") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [ingestion.catch_up_requests, rankings.futures_premium]
)
def test_filters_do_not_reparse_json_array_or_elements(plan_of, query):
    assert plan_of(query).count("from_json") == 2


def test_poll_coverage_prunes_payload_column(plan_of):
    assert "payload" not in plan_of(history.poll_coverage)


@pytest.mark.parametrize(
    "query", [rankings.top_movers, rankings.leaderboard_history, history.last_n_candles]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        screens.spike_history,
        screens.spike_episodes,
        screens.spike_forward_returns,
        screens.spike_threshold_sweep,
        screens.robust_volume_spikes,
        rankings.cross_venue_prices,
        rankings.snapshot_from_trades,
        history.build_candles,
        history.candle_gaps,
        history.reconcile_trades_with_candles,
    ],
)
def test_history_queries_avoid_unscalable_joins_python_stages_and_symbol_only_windows(
    plan_of, query
):
    plan = plan_of(query)
    assert not re.search(r"Cartesian|NestedLoop|Broadcast|Python|Pandas|Arrow", plan)
    assert not re.search(r"Window \[.*\], \[symbol#\d+\], ", plan)


def test_trade_deduplication_and_minute_aggregation_share_one_shuffle(
    plan_of, monkeypatch
):
    plans, original_materialize = [], bars.materialize

    def materialize_spy(minute_candles_df):
        plans.append(plan_of(lambda *_: minute_candles_df))
        return original_materialize(minute_candles_df)

    monkeypatch.setattr(bars, "materialize", materialize_spy)
    plan_of(history.build_candles)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_correlations_use_one_python_stage(plan_of, monkeypatch):
    plans = []
    original_connected_components = comovement.connected_components

    def connected_components_spy(edges_df):
        plans.append(plan_of(lambda *_: edges_df))
        return original_connected_components(edges_df)

    monkeypatch.setattr(comovement, "connected_components", connected_components_spy)
    plans.append(plan_of(statistics.comoving_symbol_groups))
    assert re.findall(r"\w+InPandas", "".join(plans)) == ["MapInPandas"]


def test_aqe_splits_skewed_partition_when_rows_share_same_salt(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(50_000).select("id", least("id", lit(100)).alias("key"))
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], spread_by="key"
    )
    assert len(joined_df.collect()) == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
