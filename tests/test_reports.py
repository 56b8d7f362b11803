"""Reports over small table folders with stated results.  All rows are made up for the tests."""

import datetime as dt
from pricepulse.plans import queries
from tests.builders import T0, payloads, products, runs

D1, D2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


def write(folder, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def landed(spark, folder):
    """Two rejected flattened landings, two rejected bodies and a valid landing of each kind."""
    good = '[{"id": 1, "title": "t", "price": 1, "category": "a"}]'
    flat = products(spark, [("a", 1)], "r1").union(products(spark, [("a", 1), ("a", "x")], "r2")).union(
        products(spark, [("a", None)], "r3"))
    return write(folder, feed_products=flat, feed_payloads=payloads(spark, ["[1", good, "[1, 2"]),
                 fetch_runs=runs(spark, [("r1", 1, "daily", D1, T0), ("r2", 1, "daily", D1, T0),
                                         ("r3", 2, "daily", D2, T0), ("json/run-0", 3, "daily", D2, T0)]))


def test_rejected_landings(spark, scratch_dir):
    rows = queries.rejected_landings(spark, landed(spark, scratch_dir + "/in")).collect()
    assert {(r["run_id"], r["kind"], r["logical_date"], r["error"], r["error_position"]) for r in rows} == {
        ("r2", "products", D1, "non_numeric_price", 2), ("r3", "products", D2, "missing_fields", 1),
        ("json/run-0", "payload", D2, "malformed_payload", None), ("json/run-2", "payload", None, "malformed_payload", None)}
    assert len(rows) == 4


def test_validation_error_summary(spark, scratch_dir):
    rows = queries.validation_error_summary(spark, landed(spark, scratch_dir + "/in")).collect()
    assert {tuple(r) for r in rows} == {
        (D1, "non_numeric_price", 1, 1), (D2, "missing_fields", 1, 1), (D2, "malformed_payload", 1, 1),
        (None, "malformed_payload", 1, 0)}


def test_payload_key_profile(spark, scratch_dir):
    bodies = ['[{"id": 1, "x": null}, {"id": "s", "X": [1]}, 7]', "[1", '{"id": 1}']
    rows = queries.payload_key_profile(spark, write(scratch_dir + "/in", feed_payloads=payloads(spark, bodies))).collect()
    endpoint = "https://shop.test/products"
    assert {tuple(r) for r in rows} == {
        (endpoint, "id", "number", 1, 0.5), (endpoint, "id", "string", 1, 0.5), (endpoint, "x", "null", 1, 0.5),
        (endpoint, "X", "array", 1, 0.5)}
