"""The customer vault lists months only for what it returns, so its cost follows the changes and not the months."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import vault_customers as vault

LOADS = ("customer_key bigint, name string, address string, phone string, balance int, segment string, "
         "nation_key bigint, load_date date")


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Two customers, made up for the test: one changes segment and gets a nation later, one is delivered twice unchanged."""
    base, name = str(tmp_path_factory.mktemp("loads")), "customer_vault_test"
    jan, mar, day = dt.date(2024, 1, 15), dt.date(2024, 3, 31), dt.date(2024, 2, 1)
    rows = [(1, "A", "a", "p", 5, "X", None, jan), (1, "A", "a", "p", 7, None, 3, mar), (1, "A", "a", "p", 7, None, 3, mar),
            (2, "B", None, "q", None, "X", 3, day), (2, "B", None, "q", None, "X", 3, mar)]
    spark.createDataFrame(rows, LOADS).write.parquet(f"{base}/customer_loads.parquet")
    spark.createDataFrame([(3, "N")], "n_nationkey bigint, n_name string").write.parquet(f"{base}/nation.parquet")
    vault.load_customer_vault(spark, base, name)
    return name


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_states_are_spread_over_the_months_last(spark, database):
    pit = vault.point_in_time(spark, database, "2024-01-31", "2024-03-31")
    jan, feb, mar = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
    first, second = dt.date(2024, 1, 15), dt.date(2024, 2, 1)
    assert sorted((r[0], *r[2:]) for r in pit.collect()) == [
        (jan, 1, first, None), (feb, 1, first, None), (feb, 2, second, second), (mar, 1, mar, mar), (mar, 2, second, second)]
    above = _plan(pit).split("Generate")[0]
    assert not any(step in above for step in ("Join", "Aggregate", "Window", "Sort"))


def test_the_mart_counts_months_without_joining_them(spark, database):
    mart = vault.monthly_mart(spark, database, "2024-02-29", "2024-03-31")
    got = {(r.as_of_date.month, r.nation, r.segment): (r.customers, r.balance and int(r.balance)) for r in mart.collect()}
    assert got == {(2, None, "X"): (1, 5), (2, "N", "X"): (1, None), (3, "N", None): (1, 7), (3, "N", "X"): (1, None)}
    assert "Join" not in _plan(mart)
