"""Declared schemas of the landed input tables and the bar table.

Reading with a declared schema (instead of inferring it) keeps the job's types
stable when a landing batch happens to hold only NULLs in a column, and lets
the Parquet reader prune columns from the first file on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEX_TRADES = _schema(
    ("blockchain", StringType()),
    ("project", StringType()),
    ("version", StringType()),
    ("block_time", TimestampType()),
    ("block_number", LongType()),
    ("tx_hash", StringType()),
    ("evt_index", IntegerType()),
    ("project_contract_address", StringType()),
    ("token_bought_symbol", StringType()),
    ("token_sold_symbol", StringType()),
    ("token_bought_address", StringType()),
    ("token_sold_address", StringType()),
    ("token_bought_amount", DoubleType()),
    ("token_sold_amount", DoubleType()),
    ("amount_usd", DoubleType()),
    ("taker", StringType()),
)

TOKEN_TRANSFERS = _schema(
    ("blockchain", StringType()),
    ("block_time", TimestampType()),
    ("block_number", LongType()),
    ("tx_hash", StringType()),
    ("evt_index", IntegerType()),
    ("contract_address", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("amount_raw", StringType()),
    ("amount", DoubleType()),
    ("amount_usd", DoubleType()),
)

CEX_FLOWS = _schema(
    ("blockchain", StringType()),
    ("block_time", TimestampType()),
    ("block_number", LongType()),
    ("tx_hash", StringType()),
    ("evt_index", IntegerType()),
    ("cex_name", StringType()),
    ("token_address", StringType()),
    ("token_symbol", StringType()),
    ("flow_type", StringType()),
    ("amount", DoubleType()),
    ("amount_usd", DoubleType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
)

POOL_MINTS = _schema(
    ("evt_block_time", TimestampType()),
    ("evt_block_number", LongType()),
    ("evt_tx_hash", StringType()),
    ("evt_index", IntegerType()),
    ("contract_address", StringType()),
    ("owner", StringType()),
    ("sender", StringType()),
    ("tickLower", IntegerType()),
    ("tickUpper", IntegerType()),
    ("amount", StringType()),
    ("amount0", StringType()),
    ("amount1", StringType()),
)

POOL_CREATED = _schema(
    ("pool", StringType()),
    ("token0", StringType()),
    ("token1", StringType()),
    ("fee", IntegerType()),
    ("tick_spacing", IntegerType()),
    ("evt_block_time", TimestampType()),
    ("evt_block_number", LongType()),
)

ERC20_TOKENS = _schema(
    ("blockchain", StringType()),
    ("contract_address", StringType()),
    ("symbol", StringType()),
    ("decimals", IntegerType()),
)

BAR_PAGES = _schema(
    ("symbol", StringType()),
    ("interval", StringType()),
    ("page_no", LongType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

TABLES: dict[str, StructType] = {
    "dex_trades": DEX_TRADES,
    "token_transfers": TOKEN_TRANSFERS,
    "cex_flows": CEX_FLOWS,
    "pool_mints": POOL_MINTS,
    "pool_created": POOL_CREATED,
    "erc20_tokens": ERC20_TOKENS,
    "bar_pages": BAR_PAGES,
    "minute_bar_pages": BAR_PAGES,
}

# Address columns per table; ingest lower-cases exactly these.
ADDRESS_COLUMNS: dict[str, tuple[str, ...]] = {
    "dex_trades": (
        "token_bought_address",
        "token_sold_address",
        "project_contract_address",
        "taker",
        "tx_hash",
    ),
    "token_transfers": ("contract_address", "from_address", "to_address", "tx_hash"),
    "cex_flows": ("token_address", "from_address", "to_address", "tx_hash"),
    "pool_mints": ("contract_address", "owner", "sender", "evt_tx_hash"),
    "pool_created": ("pool", "token0", "token1"),
    "erc20_tokens": ("contract_address",),
}

# The twelve positional fields of one exchange price bar, in payload order.
BAR_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "n_trades",
    "taker_buy_base",
    "taker_buy_quote",
    "ignore",
)

# Bar fields parsed as doubles.
BAR_DOUBLE_FIELDS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "taker_buy_base",
    "taker_buy_quote",
)

# Value fields of a typed bar, in output order (everything but the key).
BAR_VALUE_FIELDS = BAR_FIELDS[1:]

BAR_COLUMNS = ("symbol", "interval") + BAR_FIELDS


def _typed_bar_fields() -> list[tuple[str, object]]:
    fields: list[tuple[str, object]] = []
    for name in BAR_FIELDS:
        if name in BAR_DOUBLE_FIELDS:
            fields.append((name, DoubleType()))
        elif name == "n_trades":
            fields.append((name, LongType()))
        elif name in ("open_time", "close_time"):
            fields.append((name, TimestampType()))
        else:
            fields.append((name, StringType()))
    return fields


# The clean bar table (one row per symbol, interval and open time).
BARS = _schema(("symbol", StringType()), ("interval", StringType()), *_typed_bar_fields())

# The bar table as maintained incrementally: clean bars plus the page and position they came from.
BAR_TABLE = _schema(*[(f.name, f.dataType) for f in BARS.fields], ("page_no", LongType()), ("position", IntegerType()))

# The long-form target table.
TARGETS = _schema(
    ("symbol", StringType()),
    ("interval", StringType()),
    ("open_time", TimestampType()),
    ("halflife", DoubleType()),
    ("target", DoubleType()),
)


def with_date_column(schema: StructType, after: str, name: str = "block_date") -> StructType:
    """``schema`` with a date column inserted right after ``after``."""
    fields = []
    for f in schema.fields:
        fields.append(f)
        if f.name == after:
            fields.append(StructField(name, DateType(), True))
    return StructType(fields)
