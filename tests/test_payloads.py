import pytest

from pricepulse.plans.catalog import PayloadCatalog
from pricepulse.sources.tables import FEED_PAYLOADS
from tests.builders import payloads

GOOD = '{"id": 1, "title": "Earbuds", "price": 19.99, "category": "audio", "extra": {"ignored": true}}'


@pytest.mark.parametrize("body,verdict,pos", [
    ("[1", "malformed_payload", None),
    ('[{"a": NaN}]', "malformed_payload", None),
    ('[{"a": 1, "a": 2}]', "malformed_payload", None),
    ('{"id": 1}', "not_an_array", None),
    ("null", "not_an_array", None),
    ("[]", "empty_batch", None),
    (f"[{GOOD}, 7]", "not_an_object", 2),
    (f"[{GOOD}, null, 3]", "not_an_object", 2),
    (f"[{GOOD}]", "ok", None),
])
def test_structural_verdicts(spark, body, verdict, pos):
    row = PayloadCatalog(payloads(spark, [body])).checks.first()
    assert (row["verdict"], row["bad_position"]) == (verdict, pos)


def test_element_fields(spark):
    body = ('[{"id": 1, "title": null, "price": 47.0, "category": "a"},'
            ' {"id": "x", "price": " 12.5 ", "category": 7},'
            ' {"id": null, "title": "' + "\U0001F600" * 250 + '", "price": true}]')
    rows = PayloadCatalog(payloads(spark, [body])).products.orderBy("position").collect()
    assert (rows[0]["product_id"], rows[0]["title"], rows[0]["price_raw"], rows[0]["category_type"]) == \
        ("1", "None", "47.0", "string")
    assert (rows[1]["title"], rows[1]["price_raw"], rows[1]["category"], rows[1]["category_type"]) == \
        ("", " 12.5 ", "7", "number")
    assert rows[2]["product_id"] is None and len(rows[2]["title"]) == 200
    assert (rows[2]["category"], rows[2]["category_type"]) == (None, "absent")


def test_payload_validation_rules(spark):
    bodies = [
        '[{"id": 1, "title": "t", "price": true, "category": "a"}]',
        '[{"id": 1, "title": "t", "price": 1, "category": false}]',
        '[{"id": 1, "title": "t", "price": 1, "category": "a"}, {"id": 2, "title": "t", "price": 2, "category": 0}]',
        '[{"id": 1, "title": "t", "price": "1_000", "category": "a"}, {"id": 2, "price": 2, "category": "a"}]',
    ]
    got = {r["run_id"]: (r["valid"], r["error"], r["error_position"])
           for r in PayloadCatalog(payloads(spark, bodies)).verdicts.collect()}
    assert got["json/run-0"] == (False, "non_numeric_price", 1)
    assert got["json/run-1"] == (False, "no_categories", None)
    assert got["json/run-2"] == (True, None, None)
    assert got["json/run-3"] == (False, "missing_fields", 2)


def test_number_and_string_prices_are_equal(spark):
    body = '[{"id": 1, "title": "t", "price": 10.5, "category": "a"}, {"id": 2, "title": "t", "price": "10.50", "category": "a"}]'
    m = PayloadCatalog(payloads(spark, [body])).metrics.first()
    assert (float(m["avg_price"]), float(m["min_price"]), float(m["max_price"]), m["product_count"]) == (10.5, 10.5, 10.5, 2)


def test_numbers_keep_their_written_form(spark):
    """Also beside elements that are no objects, and beside strings that look like JSON."""
    prices = ["19.90", "12345678.9", "1e2", "0.0005", "9999999999.995", "-0", "1234567890.00499999999"]
    items = [f'{{"id": {i}, "title": "a, 12, \\"7\\": [3] \\\\", "price": {p}, "category": "c"}}'
             for i, p in enumerate(prices)]
    for body in (f"[{', '.join(items)}]", f"[{','.join(items)}, 7, [1.50]]"):
        rows = PayloadCatalog(payloads(spark, [body])).products.orderBy("position").collect()
        assert [r["price_raw"] for r in rows[:len(prices)]] == prices
        assert rows[0]["title"] == 'a, 12, "7": [3] \\'


def test_long_number_moves_no_cent(spark):
    body = '[{"id": 1, "title": "t", "price": 1234567890.00499999999, "category": "a"}]'
    assert str(PayloadCatalog(payloads(spark, [body])).metrics.first()["avg_price"]) == "1234567890.00"


def test_body_parsed_by_element(spark, monkeypatch):
    """What a body too large for one variant goes through; the limit is lowered for the test."""
    from pricepulse.sources import payloads as source
    monkeypatch.setattr(source, "VARIANT_BYTES", 0)
    parse = source.J.parse_body
    monkeypatch.setattr(source.J, "parse_body", lambda text: source.F.when(~text.startswith("["), parse(text)))
    catalog = PayloadCatalog(payloads(spark, [f"[{GOOD}, {GOOD}]", f"[{GOOD}, 7]", '[{"a": 1, "a": 2}]', "[1"]))
    assert [r["verdict"] for r in catalog.checks.orderBy("run_id").collect()] == [
        "ok", "not_an_object", "malformed_payload", "malformed_payload"]
    assert catalog.products.where("run_id = 'json/run-0'").count() == 2


def test_verdicts_and_metrics_read_each_body_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    rows = payloads(spark, [f"[{GOOD}]", f"[{GOOD}, 7]", "[1"]).collect()
    catalog = PayloadCatalog(spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(read), FEED_PAYLOADS))
    assert [r["error"] for r in catalog.verdicts.orderBy("run_id").collect()] == [None, "not_an_object", "malformed_payload"]
    assert [r["product_count"] for r in catalog.metrics.collect()] == [1]
    assert reads.value == len(rows)


@pytest.mark.parametrize("price, category, stored", [
    ("19.90", '"a"', ("a", "19.90")), ("1e2", '"a"', ("a", "100.00")), ("12.50", "1.50", ("1.50", None)),
    ("1.00499999999999999999999999999999999999999", '"a"', ("a", "1.01")), ("9999999999.994", '"a"', ("a", "9999999999.99")),
    ("1234567890.005e0", '"a"', ("a", "1234567890.01")), ("-0", '"a"', ("a", "0.00")),
])
def test_numbers_count_as_written(spark, price, category, stored):
    catalog = PayloadCatalog(payloads(spark, [f'[{{"id": 1, "title": 2, "price": {price}, "category": {category}}}]']))
    name, mean = stored
    if mean is None:  # a number is no exact match of its own name
        assert catalog.verdicts.first()["error_category"] == name
    else:
        assert [(r["category"], str(r["avg_price"])) for r in catalog.metrics.collect()] == [(name, mean)]
