"""The bar table in a relational database, loaded over JDBC.

Each batch of storable bars is written by the executors into its own staging
table, then one transaction on the driver upserts the stage into the bar
table (a new bar replaces all five measures of a stored key, new keys are
inserted) and the stage is dropped, even after a failure. A failed upsert
raises, so a streaming micro-batch fails and is replayed; replaying is
harmless because the upsert replaces.

The statements are PostgreSQL's ``INSERT ... ON CONFLICT`` or the standard
``MERGE``. Issuing them needs the JVM of a classic Spark driver and the
database's JDBC driver on the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tickbars.schemas import STORED_COLUMNS

MEASURES = ["open", "high", "low", "close", "volume"]


def _q(name: str) -> str:
    return f'"{name}"'


def create_table_sql(table: str) -> str:
    """DDL of the bar table: storage types, no nulls, key (timestamp, symbol)."""
    return (f"CREATE TABLE IF NOT EXISTS {table} ("
            f"{_q('timestamp')} TIMESTAMP WITH TIME ZONE NOT NULL, {_q('symbol')} VARCHAR(50) NOT NULL, "
            + ", ".join(f"{_q(c)} NUMERIC(10,4) NOT NULL" for c in MEASURES[:4])
            + f", {_q('volume')} NUMERIC(15,4) NOT NULL, PRIMARY KEY ({_q('timestamp')}, {_q('symbol')}))")


def upsert_sql(table: str, stage: str, dialect: str = "postgresql") -> str:
    """One statement that upserts every stage row into the bar table."""
    cols = ", ".join(_q(c) for c in STORED_COLUMNS)
    if dialect == "postgresql":
        updates = ", ".join(f"{_q(c)} = EXCLUDED.{_q(c)}" for c in MEASURES)
        return (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage} "
                f"ON CONFLICT ({_q('timestamp')}, {_q('symbol')}) DO UPDATE SET {updates}")
    if dialect == "merge":
        on = " AND ".join(f"t.{_q(c)} = s.{_q(c)}" for c in ("timestamp", "symbol"))
        updates = ", ".join(f"{_q(c)} = s.{_q(c)}" for c in MEASURES)
        values = ", ".join(f"s.{_q(c)}" for c in STORED_COLUMNS)
        return (f"MERGE INTO {table} t USING {stage} s ON {on} "
                f"WHEN MATCHED THEN UPDATE SET {updates} "
                f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")
    raise ValueError(f"unknown dialect {dialect!r}")


def _connection(spark, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def upsert_bars_jdbc(bars: DataFrame, url: str, table: str, properties: dict | None = None,
                     dialect: str = "postgresql") -> None:
    """Stage ``bars`` (storable rows) in their own table and upsert them in one
    transaction; the stage is dropped whatever happens. No bars, no statement."""
    spark = bars.sparkSession
    properties = properties or {}
    rows = bars.select(*STORED_COLUMNS)
    if rows.isEmpty():
        return
    stage = f"{table}_stage_{uuid.uuid4().hex[:8]}"
    conn = _connection(spark, url, properties)
    try:
        with_statement(conn, create_table_sql(table))
        (rows.write.mode("errorifexists")
         .option("createTableColumnTypes", "symbol VARCHAR(50)")
         .jdbc(url, stage, properties=properties))
        conn.setAutoCommit(False)
        try:
            with_statement(conn, upsert_sql(table, stage, dialect))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
    finally:
        try:
            with_statement(conn, f"DROP TABLE IF EXISTS {stage}")
        finally:
            conn.close()


def with_statement(conn, sql: str) -> None:
    stmt = conn.createStatement()
    try:
        stmt.execute(sql)
    finally:
        stmt.close()


def jdbc_sink(url: str, table: str, properties: dict | None = None, dialect: str = "postgresql"):
    """A ``sink`` for ``streaming.bars.start_bars``: upsert each batch over JDBC."""
    def write(storable: DataFrame, batch_id: int) -> None:
        upsert_bars_jdbc(storable, url, table, properties, dialect)
    return write
