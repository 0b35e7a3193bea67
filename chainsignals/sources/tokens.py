"""Token addresses and the inline stablecoin dimension.

The defaults are the Ethereum addresses of the tokens this library's jobs are
built around, as they appear in the landed tables. Every job takes them as
arguments, so other chains or deployments pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsignals.functions.addresses import normalize_address_literal

# Token addresses (lower case) of the major Ethereum tokens.
WETH = "0xc02a0c5c300033c324e1db4e9db414770aa70a45"
USDC = "0xa0b8c78c67e59daaa3a444d907e623cff972afdd"
USDT = "0xdac14f8ea146dfb3ddcfde77f7fdea10c62c605c"
DAI = "0x6b174738a916148dcb848a620f94ccaa3e6f5914"
WBTC = "0x2260011c4409a4f01901ee3f89a606b129379fed"

# Stablecoins a WETH pool is measured against: (address, symbol).
STABLECOINS: tuple[tuple[str, str], ...] = ((USDC, "USDC"), (USDT, "USDT"), (DAI, "DAI"))

# Tokens the all-token flow panel covers, in this order.
MAJOR_TOKENS: tuple[str, ...] = (WETH, USDC, USDT, DAI, WBTC)


def stable_addresses(stables=STABLECOINS) -> list[str]:
    """Lower-case addresses of a stablecoin list given as addresses or (address, symbol) pairs."""
    out = []
    for item in stables:
        addr = item[0] if isinstance(item, (tuple, list)) else item
        out.append(normalize_address_literal(addr))
    return out
