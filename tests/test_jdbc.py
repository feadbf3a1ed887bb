"""Statements of the JDBC bar-table sink (no database is started here)."""

from tickbars.sources import jdbc


def test_postgresql_upsert_replaces_all_measures():
    sql = jdbc.upsert_sql("bars", "stage_1")
    assert sql.startswith('INSERT INTO bars ("timestamp", "symbol", "open", "high", "low", "close", "volume") '
                          'SELECT "timestamp", "symbol", "open", "high", "low", "close", "volume" FROM stage_1')
    assert 'ON CONFLICT ("timestamp", "symbol") DO UPDATE SET "open" = EXCLUDED."open"' in sql
    assert sql.endswith('"volume" = EXCLUDED."volume"')


def test_merge_upsert_matches_on_the_key():
    sql = jdbc.upsert_sql("bars", "stage_1", "merge")
    assert 'ON t."timestamp" = s."timestamp" AND t."symbol" = s."symbol"' in sql
    assert "WHEN MATCHED THEN UPDATE SET" in sql and "WHEN NOT MATCHED THEN INSERT" in sql


def test_table_has_storage_types_and_key():
    ddl = jdbc.create_table_sql("bars")
    assert '"symbol" VARCHAR(50) NOT NULL' in ddl and '"volume" NUMERIC(15,4) NOT NULL' in ddl
    assert 'PRIMARY KEY ("timestamp", "symbol")' in ddl
