"""Whole jobs over a data folder of landed tables (``<folder>/<table>.parquet``).

Each job takes a SparkSession and the folder, reads the tables it needs under
their declared schemas and returns the result as a DataFrame. Jobs that write
(the bar table, the topic, reject sinks) do so under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""
