"""tickbars: one-minute OHLCV bars from market trades on Apache Spark.

The package turns raw feed frames and trade-topic messages into one-minute
open/high/low/close/volume bars, keeps them in a table laid out by UTC date,
and answers the usual questions about them (latest bars, bars of a symbol,
bars of a time range, reconciliation and audits).

Layout:

* ``functions``  -- column expressions: JSON member text, number coercion,
  event time, storage rounding.
* ``operators``  -- DataFrame -> DataFrame steps shared by batch and streaming
  jobs: frame routing, trade normalisation, the OHLCV aggregate, storage
  checks, reads of the bar table and audits.
* ``sources``    -- declared-schema readers and the writers for the topic, the
  Parquet bar table (upsert) and JDBC databases.
* ``plans``      -- whole jobs that read the landed tables of a data folder.
* ``streaming``  -- Structured Streaming jobs: feed ingest and the bar builder.
"""

__version__ = "0.1.0"
