"""Hourly flow aggregates over DEX trades, token transfers and exchange flows.

Two families:

* Swap flow: per hour, USD volume and swap count of one DEX project's trades
  that have a given token *symbol* on either leg, split by the leg it is on.
* Cross-venue flow panel: per hour and token *address*, transfer totals,
  exchange inflows and outflows, and DEX units bought and sold, with derived
  ratios.

The panel is one aggregation, not three aggregations joined together: each
source is projected onto the panel's measure columns (NULL for the other
sources' measures), the three projections are unioned, and a single
``groupBy(token, hour)`` sums them. Spark combines partial sums map-side, so
the only shuffle carries one small row per task, token and hour, and hot
tokens or hours cannot overload a task. An hour appears exactly when some
source has a kept row in it, which is the panel's timeline.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.functions.addresses import LOWER_CASE, address, normalize_address_literal
from chainsignals.functions.time import time_bucket
from chainsignals.sources.tables import scan_chain
from chainsignals.sources.tokens import WETH

SWAP_FLOW_COLUMNS = ("dex_volume_usd", "n_swaps", "weth_bought_usd", "weth_sold_usd")

# Panel measures in output order, each summed ("sum") or counted ("count").
TRANSFER_MEASURES = (
    ("total_transfer_amount", "sum"),
    ("total_transfer_usd", "sum"),
    ("transfer_count", "count"),
)
EXCHANGE_MEASURES = (
    ("cex_in_amount", "sum"),
    ("cex_out_amount", "sum"),
    ("cex_in_usd", "sum"),
    ("cex_out_usd", "sum"),
    ("cex_in_count", "count"),
    ("cex_out_count", "count"),
)
DEX_MEASURES = (
    ("dex_buy_amount", "sum"),
    ("dex_sell_amount", "sum"),
    ("dex_trade_count", "count"),
)
PANEL_MEASURES = TRANSFER_MEASURES + EXCHANGE_MEASURES + DEX_MEASURES

PANEL_COLUMNS = (
    "timestamp",
    "total_transfer_amount",
    "total_transfer_usd",
    "transfer_count",
    "cex_in_amount",
    "cex_out_amount",
    "cex_in_usd",
    "cex_out_usd",
    "cex_in_count",
    "cex_out_count",
    "air_count_proxy",
    "dex_buy_amount",
    "dex_sell_amount",
    "dex_trade_count",
    "dex_net_amount",
    "p2p_transfer_usd_proxy",
    "p2p_dominance_proxy",
)

INFLOW = "Inflow"
OUTFLOW = "Outflow"


# ----------------------------------------------------------------------------
# Filters


def filter_either_leg(df: DataFrame, left: str, right: str, value) -> DataFrame:
    """Keep rows where either leg column equals ``value`` (NULL legs never match)."""
    return df.where((F.col(left) == F.lit(value)) | (F.col(right) == F.lit(value)))


def address_column(df: DataFrame, name: str) -> Column:
    """An address column in lower-case text form.

    Ingested tables hold that form already and say so in the column's metadata. There the plain column
    is used, so comparisons reach the Parquet scan.
    """
    field = df.schema[name]
    return F.col(name) if field.metadata.items() >= LOWER_CASE.items() else address(name, field.dataType)


def _token_set(tokens: str | Sequence[str]) -> list[str]:
    if isinstance(tokens, str):
        tokens = [tokens]
    return [normalize_address_literal(t) for t in tokens]


# ----------------------------------------------------------------------------
# Swap flow (matched by symbol, on one or many venues)


def project_symbol_trades(
    trades: DataFrame,
    chain: str | None = "ethereum",
    project: str | None = "uniswap",
    symbol: str = "WETH",
    start: str | dt.datetime | None = "2022-01-01",
    end: str | dt.datetime | None = "2026-01-01",
) -> DataFrame:
    """Trades of one project on one chain with ``symbol`` on either leg, in ``[start, end)``.

    Symbols match exactly: case, white space and look-alike Unicode forms all
    count, and a NULL symbol never matches. Adds ``bought_side`` and
    ``sold_side`` telling which legs matched.
    """
    out = scan_chain(trades, chain, start, end)
    if project is not None:
        out = out.where(F.col("project") == F.lit(project))
    out = filter_either_leg(out, "token_bought_symbol", "token_sold_symbol", symbol)
    return out.withColumns(
        {
            "bought_side": F.coalesce(F.col("token_bought_symbol") == F.lit(symbol), F.lit(False)),
            "sold_side": F.coalesce(F.col("token_sold_symbol") == F.lit(symbol), F.lit(False)),
        }
    )


def swap_volume(matched: DataFrame, keys: Sequence[str] = (), bucket: str = "hour") -> DataFrame:
    """Per ``keys`` and UTC hour (or another ``bucket``, such as minute or day): USD volume, swap count, USD on the bought side and on the sold side.

    Sums skip NULL amounts; a side's sum is NULL only when every row of the
    hour is on that side and unpriced. A trade with the symbol on both legs
    adds to both sides and counts once.
    """
    usd = F.col("amount_usd")
    return matched.groupBy(*keys, time_bucket("block_time", bucket).alias("ts_hour")).agg(
        F.sum(usd).alias("dex_volume_usd"),
        F.count(F.lit(1)).alias("n_swaps"),
        F.sum(F.when(F.col("bought_side"), usd).otherwise(F.lit(0.0))).alias("weth_bought_usd"),
        F.sum(F.when(F.col("sold_side"), usd).otherwise(F.lit(0.0))).alias("weth_sold_usd"),
    )


def hourly_swap_flow(
    trades: DataFrame,
    chain: str = "ethereum",
    project: str = "uniswap",
    symbol: str = "WETH",
    start: str | dt.datetime | None = "2022-01-01",
    end: str | dt.datetime | None = "2026-01-01",
) -> DataFrame:
    """Hourly swap flow of one project: ``ts_hour, dex_volume_usd, n_swaps, weth_bought_usd, weth_sold_usd``."""
    matched = project_symbol_trades(trades, chain, project, symbol, start, end)
    return swap_volume(matched)


def swap_flow_all_venues(
    trades: DataFrame,
    symbol: str = "WETH",
    start: str | dt.datetime | None = "2022-01-01",
    end: str | dt.datetime | None = "2026-01-01",
) -> DataFrame:
    """The hourly swap flow of every ``(blockchain, project)`` at once, NULL venues included."""
    matched = project_symbol_trades(trades, None, None, symbol, start, end)
    return swap_volume(matched, keys=("blockchain", "project"))


# ----------------------------------------------------------------------------
# Panel measures per source


def _measure_frame(df: DataFrame, token: Column, values: dict[str, Column], bucket: str) -> DataFrame:
    """Project a source onto ``token, timestamp`` and every panel measure column."""
    cols = [token.alias("token"), time_bucket("block_time", bucket).alias("timestamp")]
    for name, kind in PANEL_MEASURES:
        default = F.lit(None).cast("double" if kind == "sum" else "int")
        cols.append(values.get(name, default).alias(name))
    return df.select(*cols)


def transfer_measures(
    transfers: DataFrame,
    tokens: str | Sequence[str] = WETH,
    chain: str = "ethereum",
    start="2024-01-01",
    end="2026-01-01",
    bucket: str = "hour",
) -> DataFrame:
    """Transfers of the given tokens projected onto the panel measures."""
    toks = _token_set(tokens)
    kept = scan_chain(transfers, chain, start, end)
    tok = address_column(kept, "contract_address")
    kept = kept.where(tok.isin(toks))
    return _measure_frame(
        kept,
        tok,
        {
            "total_transfer_amount": F.col("amount"),
            "total_transfer_usd": F.col("amount_usd"),
            "transfer_count": F.lit(1),
        },
        bucket,
    )


def exchange_measures(
    flows: DataFrame,
    tokens: str | Sequence[str] = WETH,
    chain: str = "ethereum",
    start="2024-01-01",
    end="2026-01-01",
    bucket: str = "hour",
) -> DataFrame:
    """Exchange flows of the given tokens projected onto the panel measures.

    Every flow type is kept (so an hour with only other types still appears);
    only ``flow_type`` exactly ``Inflow`` or ``Outflow`` adds to the measures.
    """
    toks = _token_set(tokens)
    kept = scan_chain(flows, chain, start, end)
    tok = address_column(kept, "token_address")
    kept = kept.where(tok.isin(toks))
    is_in = F.col("flow_type") == F.lit(INFLOW)
    is_out = F.col("flow_type") == F.lit(OUTFLOW)
    zero = F.lit(0.0)
    return _measure_frame(
        kept,
        tok,
        {
            "cex_in_amount": F.when(is_in, F.col("amount")).otherwise(zero),
            "cex_out_amount": F.when(is_out, F.col("amount")).otherwise(zero),
            "cex_in_usd": F.when(is_in, F.col("amount_usd")).otherwise(zero),
            "cex_out_usd": F.when(is_out, F.col("amount_usd")).otherwise(zero),
            "cex_in_count": F.when(is_in, F.lit(1)),
            "cex_out_count": F.when(is_out, F.lit(1)),
        },
        bucket,
    )


def dex_measures(
    trades: DataFrame,
    tokens: str | Sequence[str] = WETH,
    chain: str = "ethereum",
    start="2024-01-01",
    end="2026-01-01",
    bucket: str = "hour",
) -> DataFrame:
    """DEX trades touching the given token addresses projected onto the panel measures.

    Symbols are ignored, so a look-alike token named like WETH is not counted.
    A trade pairing two listed tokens counts once for each of them; a trade of
    a token for itself counts once and adds to both its sums.
    """
    toks = _token_set(tokens)
    kept = scan_chain(trades, chain, start, end)
    bought, sold = (address_column(kept, f"token_{side}_address") for side in ("bought", "sold"))
    kept = kept.where(bought.isin(toks) | sold.isin(toks))
    legs = F.array_distinct(
        F.array(F.when(bought.isin(toks), bought), F.when(sold.isin(toks), sold))
    )
    per_token = kept.withColumn("_token", F.explode(legs)).where(F.col("_token").isNotNull())
    tok = F.col("_token")
    zero = F.lit(0.0)
    return _measure_frame(
        per_token,
        tok,
        {
            "dex_buy_amount": F.when(bought == tok, F.col("token_bought_amount")).otherwise(zero),
            "dex_sell_amount": F.when(sold == tok, F.col("token_sold_amount")).otherwise(zero),
            "dex_trade_count": F.lit(1),
        },
        bucket,
    )


def aggregate_measures(
    measures: DataFrame, spec: Sequence[tuple[str, str]], keys: Sequence[str] = ("token",)
) -> DataFrame:
    """Sum and count measure columns per ``keys`` and hour, keeping SQL NULL semantics."""
    aggs = []
    for name, kind in spec:
        if kind == "sum":
            aggs.append(F.sum(name).alias(name))
        else:
            aggs.append(F.count(name).alias(name))
    return measures.groupBy(*keys, "timestamp").agg(*aggs)


def transfer_totals(transfers: DataFrame, token: str = WETH, chain="ethereum", start="2024-01-01", end="2026-01-01", bucket="hour") -> DataFrame:
    """Hourly transfer totals of one token: ``timestamp, total_transfer_amount, total_transfer_usd, transfer_count``."""
    m = transfer_measures(transfers, token, chain, start, end, bucket)
    return aggregate_measures(m, TRANSFER_MEASURES, keys=()).select(
        "timestamp", *[n for n, _ in TRANSFER_MEASURES]
    )


def exchange_flows(flows: DataFrame, token: str = WETH, chain="ethereum", start="2024-01-01", end="2026-01-01", bucket="hour") -> DataFrame:
    """Hourly exchange inflow and outflow of one token in one pass."""
    m = exchange_measures(flows, token, chain, start, end, bucket)
    return aggregate_measures(m, EXCHANGE_MEASURES, keys=()).select(
        "timestamp", *[n for n, _ in EXCHANGE_MEASURES]
    )


def dex_token_flow(trades: DataFrame, token: str = WETH, chain="ethereum", start="2024-01-01", end="2026-01-01", bucket="hour") -> DataFrame:
    """Hourly units of one token bought and sold across all DEX projects, by address."""
    m = dex_measures(trades, token, chain, start, end, bucket)
    return aggregate_measures(m, DEX_MEASURES, keys=()).select(
        "timestamp", *[n for n, _ in DEX_MEASURES]
    )


# ----------------------------------------------------------------------------
# The aligned panel and its derived columns


def aligned_measures(
    transfers: DataFrame,
    flows: DataFrame,
    trades: DataFrame,
    tokens: str | Sequence[str] = WETH,
    chain: str = "ethereum",
    start="2024-01-01",
    end="2026-01-01",
) -> DataFrame:
    """The twelve measures per ``token, timestamp`` on the combined timeline, missing values as 0.

    Equal to taking the union of the three per-source aggregates' hours and
    left-matching each aggregate, but computed with one union and one
    aggregation.
    """
    union = (
        transfer_measures(transfers, tokens, chain, start, end)
        .unionByName(exchange_measures(flows, tokens, chain, start, end))
        .unionByName(dex_measures(trades, tokens, chain, start, end))
    )
    agg = aggregate_measures(union, PANEL_MEASURES, keys=("token",))
    filled = []
    for name, kind in PANEL_MEASURES:
        zero = F.lit(0.0) if kind == "sum" else F.lit(0).cast("long")
        filled.append(F.coalesce(F.col(name), zero).alias(name))
    return agg.select("token", "timestamp", *filled)


def inflow_count_ratio(panel: DataFrame, integer_division: bool = True) -> Column:
    """Share of exchange flow events that are inflows, ``in / (in + out)``; NULL when both are 0.

    With ``integer_division`` the quotient truncates (1 for inflow-only hours,
    0 once any outflow exists), as a SQL integer division does.
    """
    i, o = F.col("cex_in_count"), F.col("cex_out_count")
    total = i + o
    if integer_division:
        return F.when(total > 0, F.expr("cex_in_count div (cex_in_count + cex_out_count)"))
    return F.when(total > 0, i.cast("double") / total.cast("double"))


def dex_net(panel: DataFrame | None = None) -> Column:
    """Net units bought on DEXs, ``dex_buy_amount - dex_sell_amount``."""
    return F.col("dex_buy_amount") - F.col("dex_sell_amount")


def p2p_residual(panel: DataFrame | None = None) -> Column:
    """Transfer USD not explained by exchange flows; can be negative."""
    return F.col("total_transfer_usd") - (F.col("cex_in_usd") + F.col("cex_out_usd"))


def p2p_dominance(panel: DataFrame | None = None) -> Column:
    """``p2p_residual / total_transfer_usd`` when the total is positive, else NULL; not clamped."""
    total = F.col("total_transfer_usd")
    return F.when(total > 0, p2p_residual() / total)


def flow_panel(
    transfers: DataFrame,
    flows: DataFrame,
    trades: DataFrame,
    tokens: str | Sequence[str] = WETH,
    chain: str = "ethereum",
    start="2024-01-01",
    end="2026-01-01",
    integer_division: bool = True,
) -> DataFrame:
    """The 17-column cross-venue panel per ``token, timestamp``; each token has its own timeline."""
    aligned = aligned_measures(transfers, flows, trades, tokens, chain, start, end)
    return with_panel_ratios(aligned, integer_division).select("token", *PANEL_COLUMNS)


def with_panel_ratios(aligned: DataFrame, integer_division: bool = True) -> DataFrame:
    """Add ``air_count_proxy``, ``dex_net_amount`` and the two p2p columns to aligned measures."""
    return aligned.withColumns(
        {
            "air_count_proxy": inflow_count_ratio(aligned, integer_division),
            "dex_net_amount": dex_net(),
            "p2p_transfer_usd_proxy": p2p_residual(),
            "p2p_dominance_proxy": p2p_dominance(),
        }
    )


def hourly_flow_panel(
    transfers: DataFrame,
    flows: DataFrame,
    trades: DataFrame,
    token: str = WETH,
    chain: str = "ethereum",
    start="2024-01-01",
    end="2026-01-01",
    integer_division: bool = True,
) -> DataFrame:
    """The panel for one token (default WETH on Ethereum, 2024 and 2025)."""
    return flow_panel(
        transfers, flows, trades, [token], chain, start, end, integer_division
    ).drop("token")


DAY_PANEL_COLUMNS = (
    "token",
    "day",
    "active_hours",
    *(name for name, _ in TRANSFER_MEASURES + EXCHANGE_MEASURES),
    "air_count_proxy",
    *(name for name, _ in DEX_MEASURES),
    "dex_net_amount",
    "p2p_transfer_usd_proxy",
    "p2p_dominance_proxy",
)


def daily_rollup(aligned: DataFrame) -> DataFrame:
    """Roll aligned hourly measures (``token, timestamp, measures…``) up to UTC days.

    Sums and counts add across the day's hours; ``active_hours`` counts the
    hours that carried any activity. The ratios are recomputed from the daily
    sums, never averaged from hourly ratios, and the inflow share is the
    fraction (a truncated share would be 0 on any day with an outflow). The
    input holds at most one row per token and hour, and the ``groupBy`` runs
    with map-side partial aggregation, so a busy token never lands whole in
    one task.
    """
    sums = [F.sum(name).alias(name) for name, _ in PANEL_MEASURES]
    daily = aligned.groupBy("token", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("active_hours"), *sums
    )
    return with_panel_ratios(daily, integer_division=False).select(*DAY_PANEL_COLUMNS)


def daily_exchange_flow(flows: DataFrame, chain: str = "ethereum") -> DataFrame:
    """Net inflow of each exchange and token on the UTC days that had transfers.

    Output: ``cex_name, token_address, day, n_transfers, net_amount``. Copies of one transfer count once;
    only ``flow_type`` exactly ``Inflow`` or ``Outflow`` is kept, and a NULL amount counts as 0.
    """
    kept = scan_chain(flows, chain, None, None).where(F.col("flow_type").isin(INFLOW, OUTFLOW))
    once = kept.dropDuplicates(["blockchain", "tx_hash", "evt_index"])
    amount = F.coalesce("amount", F.lit(0.0))
    return once.groupBy(
        "cex_name", address_column(once, "token_address").alias("token_address"), F.to_date("block_time").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.sum(F.when(F.col("flow_type") == INFLOW, amount).otherwise(-amount)).alias("net_amount"),
    )


def supply_path(daily: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Add ``supply_change``, the running total of ``net_amount``, and the days without transfers.

    ``daily`` comes from `daily_exchange_flow`; each pair of exchange and token runs from its first day to
    ``last_day``. A window holds the days of one pair, never its transfers.
    """
    by_day = Window.partitionBy("cex_name", "token_address").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date"))
    total = F.sum("net_amount").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = daily.withColumns({"_until": until, "supply_change": total})
    days = spans.withColumn("_day", F.explode(F.sequence("day", "_until")))
    active = F.col("_day") == F.col("day")
    return days.select(
        "cex_name",
        "token_address",
        F.col("_day").alias("day"),
        F.when(active, F.col("n_transfers")).otherwise(F.lit(0)).alias("n_transfers"),
        F.when(active, F.col("net_amount")).otherwise(F.lit(0.0)).alias("net_amount"),
        "supply_change",
    )
