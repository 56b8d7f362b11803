"""Small input tables built inside tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pricepulse.sources.tables import FEED_PAYLOADS, FEED_PRODUCTS, FETCH_RUNS

T0 = dt.datetime(2026, 6, 2, 9, 0, 0)


def products(spark, rows, run_id="shop/run-1", landed_at=T0):
    """Rows are (category, price) or (category, price, category_type[, product_id[, title]])."""
    out = []
    for i, r in enumerate(rows, start=1):
        category, price = r[0], r[1]
        ctype = r[2] if len(r) > 2 else ("null" if category is None else "string")
        pid = r[3] if len(r) > 3 else f"p{i}"
        title = r[4] if len(r) > 4 else f"item {i}"
        out.append((run_id, i, pid, title, None if price is None else str(price), category, ctype,
                    "d", "img", landed_at))
    return spark.createDataFrame(out, FEED_PRODUCTS)


def payloads(spark, bodies, landed_at=T0):
    rows = [(f"json/run-{i}", "https://shop.test/products", landed_at, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_PAYLOADS)


def runs(spark, rows):
    """Rows are (run_id, source_id, run_type, logical_date, triggered_at)."""
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], r[4]) for r in rows],
                                 FETCH_RUNS.fieldNames()).select(
        "run_id", "source_id", "run_type", "logical_date", "data_interval_start", "triggered_at")
