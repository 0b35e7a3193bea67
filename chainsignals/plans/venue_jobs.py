"""Jobs on trading venues and their traders, over a landing root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsignals.operators import venues as V
from chainsignals.plans.workspace import materialize, prepare_session
from chainsignals.sources.tables import read_table

#: Shares of trades whose largest size is reported: the median, and where large and very large trades begin.
SIZE_QUANTILES = (0.5, 0.9, 0.99)


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare_session(spark), root, "dex_trades")


def venue_traders(spark: SparkSession, root: str) -> DataFrame:
    """How many different traders each venue has by day, week and month."""
    return V.count_traders(V.daily_traders(_trades(spark, root)))


def trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """What counts as a large trade at each venue, by month, and over all months where ``month`` is NULL."""
    sizes = materialize(V.monthly_sizes(_trades(spark, root)))
    monthly = V.size_quantiles(sizes, [*V.VENUE, "month"], SIZE_QUANTILES)
    ever = V.size_quantiles(sizes, V.VENUE, SIZE_QUANTILES).withColumn("month", F.lit(None).cast("timestamp"))
    return monthly.unionByName(ever)


def swap_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of trades by one trader, with pauses of half an hour at most."""
    return V.trade_sessions(_trades(spark, root))


def flow_cube(spark: SparkSession, root: str) -> DataFrame:
    """WETH swap flow by chain, project and day, with every subtotal."""
    return V.flow_cube(_trades(spark, root))


FLOW_CUBE_SQL = """
SELECT blockchain, project, date_trunc('day', block_time AT TIME ZONE 'UTC') AS day,
       grouping(blockchain) = 1 AS all_chains, grouping(project) = 1 AS all_projects,
       grouping(date_trunc('day', block_time AT TIME ZONE 'UTC')) = 1 AS all_days,
       sum(amount_usd) AS dex_volume_usd, count(*) AS n_swaps,
       sum(CASE WHEN token_bought_symbol = 'WETH' THEN amount_usd ELSE 0 END) AS weth_bought_usd,
       sum(CASE WHEN token_sold_symbol = 'WETH' THEN amount_usd ELSE 0 END) AS weth_sold_usd
FROM dex_trades
WHERE (token_bought_symbol = 'WETH' OR token_sold_symbol = 'WETH')
  AND block_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY CUBE (blockchain, project, date_trunc('day', block_time AT TIME ZONE 'UTC'))
"""
