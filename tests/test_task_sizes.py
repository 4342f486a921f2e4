"""Tests that task count scales with input size while rows per task stay bounded."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from marketscreen.functions.clock import DAY, MINUTE
from marketscreen.operators import bars, leaderboard, partitions
from marketscreen.schemas import PRICES, TRADES
from tests.builders import START_MS, candle, candles, make_df


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize("minutes", [1000, 4000])
def test_rollup_limits_minutes_per_task(spark, minutes):
    trades = spark.range(minutes).selectExpr(
        "id AS trade_id",
        "string(id DIV 3) AS symbol",
        "timestamp_seconds(id * 60) AS ts",
        "2.5 AS price",
        "1L AS quantity",
    )
    candles_df = bars.build_candles(trades, ["3m"])
    trades_per_task = [
        n
        for _, n in candles_df.groupBy(spark_partition_id())
        .sum("trade_count")
        .collect()
    ]
    assert sum(trades_per_task) == minutes and max(trades_per_task) <= 200


def test_skewed_group_is_not_shuffled_to_one_task(spark):
    skewed_df = spark.range(1000, numPartitions=10).select(
        least("id", lit(200)).alias("key")
    )

    def count_by_task(df):
        return (
            df.withColumn("task", spark_partition_id()).groupBy("key", "task").count()
        )

    counts = [
        n
        for *_, n in partitions.aggregate_within_groups(
            skewed_df, ["key"], count_by_task
        ).collect()
    ]
    assert sum(counts) == 1000 and max(counts) <= 100


@pytest.mark.parametrize("copies", [2, 500])
def test_malformed_trades_produce_same_candles_with_and_without_skew(spark, copies):
    # Synthetic malformed trades.
    def trade(trade_id, price, symbol="A", time=START_MS, quantity=1):
        return (
            trade_id,
            symbol,
            time and time * 1000,
            price and Decimal(price),
            quantity,
            0,
        )

    same_id_trades = [trade(2, 5), trade(2, 3), trade(2, 4, time=START_MS + MINUTE)]
    invalid_trades = [
        trade(4, None),
        trade(5, -1),
        trade(6, 9, time=None),
        trade(7, 9, quantity=0),
    ]
    rows = [
        trade(1, 2),
        trade(3, 7, symbol=None),
        *invalid_trades,
    ] * copies + same_id_trades
    candles_df = bars.build_candles(make_df(spark, rows, TRADES), ["1m", "3m"])
    actual_df = candles_df.select(
        "interval_code", "symbol", "open_time", *PRICES, "volume", "trade_count"
    )
    assert actual_df.orderBy(actual_df.columns).collect() == [
        ("1m", None, START_MS, 7, 7, 7, 7, 7, 1),
        ("1m", "A", START_MS, 2, 5, 2, 5, 10, 3),
        ("1m", "A", START_MS + MINUTE, 4, 4, 4, 4, 4, 1),
        ("3m", None, START_MS, 7, 7, 7, 7, 7, 1),
        ("3m", "A", START_MS, 2, 5, 2, 4, 14, 4),
    ]
    assert bars.build_candles(make_df(spark, [], TRADES), ["1m", "3m"]).isEmpty()


@pytest.mark.parametrize("symbols", [50, 200])
def test_board_shares_are_repartitioned_before_explode(spark, capsys, symbols):
    rows = [candle(f"S{i}", 100, i) for i in range(symbols)]
    shares_df = leaderboard.board_shares(candles(spark, rows))
    leaderboards_df = leaderboard.rank_hourly_leaderboards(
        shares_df, START_MS, START_MS + 2 * DAY, n=1
    )
    leaderboards_df.explain()
    explode_input_plan = capsys.readouterr().out.split("Generate", 1)[1]
    repartition_match = re.search(r"(\d+)\), REPARTITION_BY_NUM", explode_input_plan)
    assert repartition_match and int(repartition_match[1]) >= symbols * 24 / 100
    assert [row.sum_volume for row in leaderboards_df.collect()] == [symbols - 1] * 24
