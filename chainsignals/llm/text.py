"""Working on whole texts inside Spark tasks.

Texts reach Python as UTF-8 bytes in Arrow batches, so nothing is decoded that a function does
not need as characters. A null text is an empty one. Bytes that aren't valid UTF-8 become U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Lower-case A-Z, and every other ASCII character but digits and letters to a space.
_ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and not 123 <= c <= 127 else 32
    for c in range(256)
)


def blank_words(text: bytes) -> list[bytes]:
    """Runs without ASCII white space."""
    return text.split()


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII digits, letters (lower-cased) and any non-ASCII characters."""
    return text.translate(_ALNUM).split()


def read_corpus(spark, root: str, table: str = "documents") -> DataFrame:
    """One table of a corpus folder, by any path that Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def group_key(column: str) -> Column:
    """A text column as a join key in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: str,
    start: Callable[[], Callable[..., tuple]],
    beside: Sequence[str] = (),
) -> DataFrame:
    """The columns in ``keep``, with new ``fields`` computed from each row's whole text.

    ``start`` runs once in each task and returns the function applied to every text and to the values
    of the columns ``beside`` it, so tables and models are set up once. Memory holds one Arrow batch
    at a time.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([df.schema[c] for c in keep] + list(added))
    kinds = [f.type for f in to_arrow_schema(added)]
    names = [*keep, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = start()
        for batch in batches:
            texts = batch.column(len(keep)).cast(pa.binary())
            more = [c.to_pylist() for c in batch.columns[len(keep) + 1 :]]
            columns = list(zip(*(of(t.as_py() or b"", *m) for t, *m in zip(texts, *more, strict=True)), strict=True))
            if columns:
                made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=names)

    private = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    others = [F.col(c).alias(f"b{i}") for i, c in enumerate(beside)]
    return df.select(*private, F.make_valid_utf8(F.col(text).cast("string")).alias("t"), *others).mapInArrow(run, schema)
