"""Hex address handling.

On-chain addresses are 20-byte values written as ``0x`` plus 40 hex digits.
Sources disagree on case (checksummed mixed case versus lower case), so every
comparison in this library runs on the lower-case text form.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType

#: Metadata of columns that hold addresses in lower-case text form already. Parquet files keep it.
LOWER_CASE = {"lower_case": True}

_HEX_ADDRESS = re.compile(r"^0x[0-9a-fA-F]+$")


def normalize_address_literal(value: str) -> str:
    """Validate a Python-side address argument and return its lower-case form."""
    if not isinstance(value, str) or not _HEX_ADDRESS.match(value):
        raise ValueError(f"not a 0x-prefixed hex address: {value!r}")
    return value.lower()


def address(c: Column | str, data_type: DataType | None = None) -> Column:
    """Lower-case ``0x…`` text form of an address column.

    Binary columns (raw 20-byte values) are rendered as ``0x`` + lower-case hex.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, BinaryType):
        return F.concat(F.lit("0x"), F.lower(F.hex(col)))
    return F.lower(col)
