"""Jobs over the sf0.01 tables against their DuckDB SQL."""

import pytest

from tests import compare
from tickbars.plans import batch
from tickbars.plans.sql import oracle_queries
# Results of millions of rows are compared inside DuckDB.
LARGE = {"bars_gap_filled": batch.bars_gap_filled}
ORDERED = {"bars_latest", "bars_latest_for_symbol", "bars_sorted"}


@pytest.mark.parametrize("name", sorted(LARGE))
def test_large_job_matches_sql(spark, sf001, scratch, name):
    df = LARGE[name](spark, sf001)
    df.write.parquet(f"{scratch}/result")
    con, columns = compare.duck(sf001), ", ".join(f'"{c}"' for c in df.columns)
    con.execute(f"CREATE TABLE got AS SELECT {columns} FROM '{scratch}/result/*.parquet'")
    con.execute(f"CREATE TABLE expected AS SELECT {columns} FROM ({oracle_queries()[name]})")
    assert con.sql("SELECT * FROM got LIMIT 1").fetchall()
    for a, b in (("got", "expected"), ("expected", "got")):
        assert con.sql(f"SELECT * FROM {a} EXCEPT ALL SELECT * FROM {b} LIMIT 3").fetchall() == []
