"""Price-bar jobs over a landing root holding ``bar_pages.parquet``.

Each job takes ``(spark, root)`` and returns a DataFrame. Jobs that produce a
table for later jobs write it (Parquet, replacing the previous one) under
``out`` or a fresh folder in the shared checkpoint folder, and return the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsignals.operators import bars as B
from chainsignals.operators import series as S
from chainsignals.plans.workspace import materialize, prepare_session, work_dir
from chainsignals.sources.bar_pages import explode_bar_pages
from chainsignals.sources.schemas import BAR_COLUMNS, BARS, TARGETS
from chainsignals.sources.sinks import read_dataset, write_dataset
from chainsignals.sources.tables import read_table

# Series the signals are evaluated against, and its span.
EVAL_SYMBOL = "ETHUSDT"
EVAL_INTERVAL = "1h"
EVAL_START = "2022-01-01"
EVAL_END = "2026-02-01"

# Half-life grid for the all-series target table: up to a week of minute bars.
MULTI_SERIES_HALFLIVES = (0, 1, 24, 168, 720, 10080)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "bar_pages")


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """The clean bar table computed from the landed pages (not written)."""
    return B.clean_bars(_pages(spark, root))


def series_bars(spark: SparkSession, root: str, value: str = "close") -> DataFrame:
    """``symbol, interval, open_time, value`` of every clean bar, materialized.

    Series operators read their input more than once (to count rows per time
    bucket and to number them), so the parsed and de-duplicated bars are
    checkpointed once instead of being rebuilt from the pages each time. The
    bar table is small next to the event tables: one row per series and bar.
    """
    return materialize(clean_bars(spark, root).select("symbol", "interval", "open_time", value))


def eval_closes(spark: SparkSession, root: str) -> DataFrame:
    """All clean bars of the evaluation series (``EVAL_SYMBOL``, ``EVAL_INTERVAL``)."""
    return B.select_bars(clean_bars(spark, root), EVAL_SYMBOL, EVAL_INTERVAL, keep_keys=True)


def bar_pages_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One untyped row per landed bar, with page number and position in the page."""
    return explode_bar_pages(_pages(spark, root))


def typed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar typed (no de-duplication); bad numbers fail the job."""
    return B.type_bars(explode_bar_pages(_pages(spark, root)))


def price_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the clean bar table and write it partitioned by symbol and interval."""
    path = out or work_dir(spark, "price_bars")
    write_dataset(clean_bars(spark, root), path, partition_by=B.SERIES_KEYS, sort_by=("open_time",))
    return read_dataset(spark, path, BARS).select(*BAR_COLUMNS)


def bars_for_symbol(
    spark: SparkSession,
    root: str,
    symbol: str = EVAL_SYMBOL,
    interval: str = EVAL_INTERVAL,
    start: str | None = EVAL_START,
    end: str | None = EVAL_END,
) -> DataFrame:
    """Clean bars of one symbol and interval with inclusive bounds on open time."""
    return B.select_bars(clean_bars(spark, root), symbol, interval, start, end)


def bar_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Open times that landed more than once, with the winning page and position."""
    return B.bar_dedup_report(B.type_bars(explode_bar_pages(_pages(spark, root))))


def bar_series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Missing and repeated bars per series."""
    return B.series_coverage(_pages(spark, root))


def bar_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based position of every clean bar in its series."""
    bars = materialize(clean_bars(spark, root).select("symbol", "interval", "open_time"))
    return S.with_row_index(bars).select("symbol", "interval", "open_time", "i")


def next_bar_close(spark: SparkSession, root: str) -> DataFrame:
    """Close of the next bar in the series for every clean bar."""
    return S.next_value(series_bars(spark, root))


def forward_ema(spark: SparkSession, root: str, halflife: float = 24) -> DataFrame:
    """Forward exponentially weighted mean of later closes at one half-life."""
    return S.forward_ema(series_bars(spark, root), halflife)


def forward_target(spark: SparkSession, root: str, halflife: float = 24) -> DataFrame:
    """Forward smoothed log-return target at one half-life."""
    return S.forward_target(series_bars(spark, root), halflife)


def forward_return(spark: SparkSession, root: str) -> DataFrame:
    """One-step forward log return to the next present close."""
    return S.forward_return(series_bars(spark, root))


def backward_return(spark: SparkSession, root: str) -> DataFrame:
    """One-step backward log return against the preceding bar."""
    return S.backward_return(series_bars(spark, root))


def target_family(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Targets at every half-life of the default grid, written as the target table."""
    path = out or work_dir(spark, "target_family")
    targets = S.target_family(series_bars(spark, root), S.DEFAULT_HALFLIVES)
    write_dataset(targets, path, partition_by=B.SERIES_KEYS, sort_by=("open_time", "halflife"))
    return read_dataset(spark, path, TARGETS).select(*TARGETS.fieldNames())


#: Half-lives of minute targets, in minutes: up to a week.
MINUTE_HALFLIVES = (0, 1, 5, 15, 60, 240, 720, 1440, 4320, 10_080)


def minute_bar_targets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forward targets of every one-minute bar, written as a table of their own."""
    prepare_session(spark)
    bars = B.clean_bars(read_table(spark, root, "minute_bar_pages")).select(*B.BAR_KEY, "close")
    path = out or work_dir(spark, "minute_bar_targets")
    write_dataset(S.target_family(materialize(bars), MINUTE_HALFLIVES), path, partition_by=B.SERIES_KEYS)
    return read_dataset(spark, path).select(*B.BAR_KEY, "halflife", "target")


def bar_rollup_check(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars rolled up to hours beside the downloaded hourly bars, and whether they agree."""
    hourly = materialize(clean_bars(spark, root).where("interval = '1h'"))
    minutes = B.clean_bars(read_table(spark, root, "minute_bar_pages")).where("interval = '1m'")
    return B.compare_rollup(materialize(B.hours_from_minutes(minutes)), hourly)


def multi_symbol_target_family(
    spark: SparkSession, root: str, halflives=MULTI_SERIES_HALFLIVES
) -> DataFrame:
    """Targets for every series in the bar table at once over a caller-given grid."""
    return S.target_family(series_bars(spark, root), halflives)


# Landed pages exploded, typed and de-duplicated; shared by the bar statements below.
BARS_CTES = """
pages AS (
    SELECT symbol, "interval", page_no, json_transform(payload, '[["VARCHAR"]]') AS bars
    FROM bar_pages
),
exploded AS (
    SELECT symbol, "interval", page_no, CAST(pos - 1 AS INTEGER) AS "position",
           bars[pos][1] AS open_time, bars[pos][2] AS open, bars[pos][3] AS high,
           bars[pos][4] AS low, bars[pos][5] AS close, bars[pos][6] AS volume,
           bars[pos][7] AS close_time, bars[pos][8] AS quote_volume, bars[pos][9] AS n_trades,
           bars[pos][10] AS taker_buy_base, bars[pos][11] AS taker_buy_quote,
           bars[pos][12] AS "ignore"
    FROM (SELECT *, unnest(generate_series(1, len(bars))) AS pos FROM pages)
),
typed AS (
    SELECT symbol, "interval", page_no, "position",
           make_timestamp(CAST(open_time AS BIGINT) * 1000) AS open_time,
           CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
           CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume,
           make_timestamp(CAST(close_time AS BIGINT) * 1000) AS close_time,
           CAST(quote_volume AS DOUBLE) AS quote_volume, CAST(n_trades AS BIGINT) AS n_trades,
           CAST(taker_buy_base AS DOUBLE) AS taker_buy_base,
           CAST(taker_buy_quote AS DOUBLE) AS taker_buy_quote, "ignore"
    FROM exploded
),
clean AS (
    SELECT symbol, "interval", open_time, open, high, low, close, volume, close_time, quote_volume,
           n_trades, taker_buy_base, taker_buy_quote, "ignore"
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, "interval", open_time ORDER BY page_no, "position") AS rn
        FROM typed)
    WHERE rn = 1
),
priced AS (
    SELECT *, CASE WHEN isfinite(close) THEN close END AS p FROM clean
)
"""

BAR_PAGES_EXPLODED_SQL = "WITH " + BARS_CTES + "SELECT * FROM exploded"

TYPED_BARS_SQL = "WITH " + BARS_CTES + "SELECT * FROM typed"

PRICE_BARS_SQL = "WITH " + BARS_CTES + "SELECT * FROM clean"

BARS_FOR_SYMBOL_SQL = (
    "WITH "
    + BARS_CTES
    + """SELECT open_time, open, high, low, close, volume, close_time, quote_volume, n_trades,
       taker_buy_base, taker_buy_quote, "ignore"
FROM clean
WHERE symbol = 'ETHUSDT' AND "interval" = '1h'
  AND open_time >= TIMESTAMP '2022-01-01 00:00:00' AND open_time <= TIMESTAMP '2026-02-01 00:00:00'"""
)

BAR_DEDUP_SQL = (
    "WITH "
    + BARS_CTES
    + """SELECT symbol, "interval", open_time, count(*) AS copies,
       first(page_no ORDER BY page_no, "position") AS kept_page_no,
       first("position" ORDER BY page_no, "position") AS kept_position,
       count(DISTINCT row(open, high, low, close, volume, close_time, quote_volume, n_trades,
                          taker_buy_base, taker_buy_quote, "ignore")) > 1 AS differs
FROM typed
GROUP BY symbol, "interval", open_time
HAVING count(*) >= 2"""
)

BAR_ROW_INDEX_SQL = (
    "WITH "
    + BARS_CTES
    + """SELECT symbol, "interval", open_time,
       row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time) - 1 AS i
FROM clean"""
)

NEXT_BAR_CLOSE_SQL = (
    "WITH "
    + BARS_CTES
    + """SELECT symbol, "interval", open_time, close,
       lead(close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS next_close
FROM clean"""
)

FORWARD_RETURN_SQL = (
    "WITH "
    + BARS_CTES
    + """, nxt AS (
    SELECT symbol, "interval", open_time, p,
           first_value(p IGNORE NULLS) OVER (
               PARTITION BY symbol, "interval" ORDER BY open_time
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
    FROM priced
)
SELECT symbol, "interval", open_time, CASE WHEN np / p > 0 THEN ln(np / p) END AS fwd_return
FROM nxt"""
)

BACKWARD_RETURN_SQL = (
    "WITH "
    + BARS_CTES
    + """, prv AS (
    SELECT symbol, "interval", open_time, p,
           lag(p) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS pp
    FROM priced
)
SELECT symbol, "interval", open_time, CASE WHEN p / pp > 0 THEN ln(p / pp) END AS bwd_return
FROM prv"""
)

BAR_SERIES_COVERAGE_SQL = (
    "WITH "
    + BARS_CTES
    + """, spans AS (
    SELECT symbol, "interval", min(open_time) AS first_open, max(open_time) AS last_open,
           count(*) AS n_bars
    FROM clean GROUP BY symbol, "interval"
),
landed AS (
    SELECT symbol, "interval", CAST(sum(len(bars)) AS BIGINT) AS landed,
           count(*) FILTER (WHERE len(bars) = 0) AS empty_pages
    FROM pages GROUP BY symbol, "interval"
),
steps AS (
    SELECT *, CAST(regexp_extract("interval", '^([0-9]+)[smhdw]$', 1) AS BIGINT) * CASE
              regexp_extract("interval", '^[0-9]+([smhdw])$', 1)
              WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 WHEN 'd' THEN 86400
              WHEN 'w' THEN 604800 END * 1000000 AS step_us
    FROM spans
)
SELECT coalesce(s.symbol, l.symbol) AS symbol, coalesce(s."interval", l."interval") AS "interval",
       s.first_open, s.last_open, coalesce(s.n_bars, 0) AS n_bars,
       (epoch_us(s.last_open) - epoch_us(s.first_open)) // s.step_us + 1 AS expected,
       (epoch_us(s.last_open) - epoch_us(s.first_open)) // s.step_us + 1 - coalesce(s.n_bars, 0) AS missing,
       coalesce(l.landed, 0) AS landed, coalesce(l.empty_pages, 0) AS empty_pages
FROM steps s FULL JOIN landed l ON s.symbol = l.symbol AND s."interval" = l."interval\""""
)


def forward_mean_ctes(halflives) -> str:
    """Statement parts computing forward smoothed means by recursion from the last bar back.

    Follows the bar parts; ``scan`` holds one row per bar and half-life. ``m``
    is the weighted mean of the present closes from a row on and ``w`` its
    total weight; a bar's ``ema`` is the following row's ``m``.
    """
    grid = ", ".join(str(float(h)) for h in halflives)
    return f""", numbered AS (
    SELECT symbol, "interval", open_time, p,
           row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) AS r
    FROM priced
),
params AS (
    SELECT h AS halflife, CASE WHEN h > 0 THEN pow(2.0, -1.0 / h) ELSE 0 END::DOUBLE AS d
    FROM (SELECT unnest([{grid}]::DOUBLE[]) AS h)
),
scan AS (
    SELECT n.symbol, n."interval", q.halflife, q.d, n.r, n.open_time, n.p,
           NULL::DOUBLE AS ema,
           (CASE WHEN n.p IS NULL THEN 0 ELSE 1 END)::DOUBLE AS w,
           n.p AS m
    FROM numbered n CROSS JOIN params q WHERE n.r = 1
    UNION ALL
    SELECT n.symbol, n."interval", s.halflife, s.d, n.r, n.open_time, n.p,
           s.m AS ema,
           CASE WHEN n.p IS NULL THEN s.d * s.w ELSE 1 + s.d * s.w END::DOUBLE AS w,
           CASE WHEN n.p IS NULL THEN s.m
                ELSE (n.p + s.d * s.w * coalesce(s.m, 0)) / (1 + s.d * s.w) END::DOUBLE AS m
    FROM scan s JOIN numbered n
      ON n.symbol = s.symbol AND n."interval" = s."interval" AND n.r = s.r + 1
)
"""


def _forward_mean_sql(halflives) -> str:
    return "WITH RECURSIVE " + BARS_CTES + forward_mean_ctes(halflives)


TARGET_FAMILY_SQL = _forward_mean_sql(S.DEFAULT_HALFLIVES) + """SELECT symbol, "interval", open_time, halflife,
       CASE WHEN ema / p > 0 THEN ln(ema / p) END AS target
FROM scan"""

MULTI_SYMBOL_TARGET_FAMILY_SQL = _forward_mean_sql(MULTI_SERIES_HALFLIVES) + """SELECT symbol, "interval", open_time, halflife,
       CASE WHEN ema / p > 0 THEN ln(ema / p) END AS target
FROM scan"""

FORWARD_TARGET_SQL = _forward_mean_sql([24]) + """SELECT symbol, "interval", open_time,
       CASE WHEN ema / p > 0 THEN ln(ema / p) END AS target
FROM scan"""

FORWARD_EMA_SQL = _forward_mean_sql([24]) + """SELECT symbol, "interval", open_time, ema
FROM scan"""
