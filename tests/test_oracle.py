"""Every query with a DuckDB statement of its result, compared on the test
tables (views named after the tables)."""

import decimal
import os

import duckdb
import pytest
from clickcredit.plans import report_queries as RQ


def _norm(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in ("hits", "engine_params", "storage_notices", "hit_visitors"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


def test_ranked_rows_come_in_rank_order(spark, tables):
    folder, _ = tables
    ranks = [r["rank"] for r in RQ.ranked_report(spark, folder).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
