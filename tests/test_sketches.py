"""Sketch-based jobs stay within their allowed error of the exact values, row by row."""

import os

import pytest

from relayline.plans import deliveries
from relayline.plans.reference import reference_sql
from tests.compare import duck_rows, duckdb_for, spark_rows


def _keyed(rows, nkeys):
    return {r[:nkeys]: r[nkeys:] for r in rows}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lag_percentiles_within_two_percent(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    got = _keyed(spark_rows(deliveries.delivery_lag(spark, folder)), 2)
    want = _keyed(duck_rows(duckdb_for(folder), reference_sql("delivery_lag_exact"))[0], 2)
    assert got.keys() == want.keys()
    for key, (n, *pcts) in want.items():
        g_n, *g_pcts = got[key]
        assert g_n == n
        for g, w in zip(g_pcts, pcts):
            assert abs(g[1] - w[1]) <= 0.02 * abs(w[1]) + 1e-9, (key, g, w)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_messages_within_five_percent(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    got = _keyed(spark_rows(deliveries.distinct_messages_hourly(spark, folder)), 2)
    want = _keyed(duck_rows(duckdb_for(folder), reference_sql("distinct_messages_exact"))[0], 2)
    assert got.keys() == want.keys()
    for key, (approx, rows) in want.items():
        g_approx, g_rows = got[key]
        assert g_rows == rows
        assert abs(g_approx[1] - approx[1]) <= 0.05 * approx[1], key
