"""Each query with a DuckDB statement of its result returns exactly that multiset of rows."""

import duckdb
import pytest

from eventstrata.plans import reports
from eventstrata.plans.oracles import ORACLE_SQL
from eventstrata.sources.tables import table_path
from tests.compare import duck_rows, rows_of

TABLES = ["intake_posts", "landed_lines", "bronze_page_load", "silver_page_load", "gold_page_loads"]


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, scale, name):
    tables_dir = f"{data_root}/{scale}"
    ours = getattr(reports, f"run_{name}")(spark, tables_dir)
    expected = _duck(tables_dir).sql(ORACLE_SQL[name]).fetchall()
    got = rows_of(ours.collect())
    want = duck_rows(expected)
    assert sum(got.values()) == sum(want.values())
    assert got == want
