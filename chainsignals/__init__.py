"""chainsignals: on-chain market-signal jobs on Spark.

Builds clean hourly tables from exchange price bars, DEX trades, token
transfers, exchange flows and liquidity deposits, derives flow and
liquidity signals from them, computes forward exponentially smoothed return
targets at many half-lives, and evaluates each signal by its correlation
curve across half-lives.

Layout:

* ``functions``  Column expressions (addresses, time buckets, strict casts, ratios).
* ``sources``    Declared schemas, table readers, landed bar pages, writers.
* ``operators``  DataFrame-to-DataFrame building blocks.
* ``plans``      Jobs of ``(spark, root)`` that read a landing root and return a table.
* ``streaming``  Structured Streaming versions of the table-maintaining jobs.
"""

__version__ = "0.1.0"
