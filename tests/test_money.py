import random
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from pricepulse.functions import money
from pricepulse.plans.catalog import FlatCatalog
from tests.builders import products


def metrics_of(spark, rows):
    df = FlatCatalog(products(spark, rows)).metrics
    return {r["category"]: (r["avg_price"], r["min_price"], r["max_price"], r["product_count"])
            for r in df.collect()}


def test_metric_rounding_cases(spark):
    rows = (
        [("Audio", "0")]
        + [("audio", p) for p in ("19.99", "100", "45.5")]
        + [("half", p) for p in ("1.00", "1.01")]
        + [("kid's wear", p) for p in ("1.13", "1.14")]
        + [("near", "0.01")] * 10000 + [("near", "0")] * 10001
        + [("sub", p) for p in ("0.004", "0.005")]
        + [("top", "9999999999.99")]
        + [("óculos", "2.675")]
    )
    got = metrics_of(spark, rows)
    D = Decimal
    assert got["Audio"] == (D("0.00"), D("0.00"), D("0.00"), 1)
    assert got["audio"] == (D("55.16"), D("19.99"), D("100.00"), 3)
    assert got["half"] == (D("1.01"), D("1.00"), D("1.01"), 2)
    assert got["kid's wear"] == (D("1.14"), D("1.13"), D("1.14"), 2)
    assert got["near"] == (D("0.00"), D("0.00"), D("0.01"), 20001)
    assert got["sub"] == (D("0.00"), D("0.00"), D("0.01"), 2)
    assert got["top"] == (D("9999999999.99"),) * 3 + (1,)
    assert got["óculos"] == (D("2.68"), D("2.68"), D("2.68"), 1)


@pytest.mark.parametrize("raw,status,value", [
    ("0", "ok", "0"), ("-0", "ok", "0"), (" 12.5 ", "ok", "12.5"), ("1e2", "ok", "100"),
    ("1_000", "ok", "1000"), (".5", "ok", "0.5"), ("5.", "ok", "5"), (" 12.5　", "ok", "12.5"),
    ("0.0000000000005", "ok", "0.000000000001"),
    ("abc", "non_numeric", None), ("12,50", "non_numeric", None), (" ", "non_numeric", None),
    ("NaN", "non_numeric", None), ("Infinity", "non_numeric", None), ("-Infinity", "non_numeric", None),
    ("1__0", "non_numeric", None), ("_1", "non_numeric", None),
    ("-0.01", "negative", None), ("-1e-30", "negative", None),
    ("1e10", "out_of_range", None), ("9999999999.995", "out_of_range", None), ("1e400", "out_of_range", None),
    ("9999999999.994", "ok", "9999999999.994"),
    ("", "missing", None), (None, "missing", None),
])
def test_price_parsing(spark, raw, status, value):
    df = FlatCatalog(products(spark, [("a", raw)])).normalized
    row = df.select("price_status", "price").first()
    assert row["price_status"] == status
    assert (row["price"] is None) if value is None else row["price"] == Decimal(value)


def test_mean_is_exact_for_large_groups(spark):
    # sum/count = 0.005 - 1e-12/n, just below the half cent: rounds down.
    from pricepulse.functions.money import money_mean
    df = spark.range(1).select(
        F.lit(Decimal("5000.000000000000") - Decimal("0.000000000001")).cast("decimal(32,12)").alias("s"),
        F.lit(1_000_000).cast("long").alias("n"))
    assert df.select(money_mean("s", "n")).first()[0] == Decimal("0.00")


def test_range_is_tested_before_rounding(spark):
    rows = spark.createDataFrame([("9999999999.9949999999999",), ("9999999999.995",), ("9999999999." + "9" * 40,),
                                  ("9999999999.994" + "9" * 40,), ("1e10",), ("0." + "0" * 50 + "1",)], "raw string")
    got = money.with_price(rows, "raw").select("price_status", money.to_money("price")).collect()
    assert [r[0] for r in got] == ["ok", "out_of_range", "out_of_range", "ok", "out_of_range", "ok"]
    assert str(got[0][1]) == "9999999999.99"


def literals(seed: int = 3) -> list[str]:
    """Price texts of many forms, with values around the limits and extreme exponents."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    out = ["12345678901234567890123456789012345678901e-30", "1e-9999999", "1e-99999999999", "1e99999999999", "0e99999999999",
           "9999999999.99499999999999999999999999999999999", "9.999999999995e9", "999999999999500000e-8", "0.0" + "9" * 60 + "e12"]
    for _ in range(600):
        text = digits(rng.choice([0, 1, 5, 12, 45])) + rng.choice(["", "." + digits(rng.choice([0, 2, 14, 50]))])
        out.append(rng.choice(["", "-", "+"]) + text + rng.choice(["", "", f"e{rng.randint(-60, 60)}", f"E-{rng.randint(0, 20000)}"]))
    return out + [str(Decimal("9999999999.995") + Decimal(rng.randint(-9, 9)).scaleb(-rng.randint(3, 30))) for _ in range(100)]


def test_every_literal_is_priced_like_a_decimal(spark):
    def expected(text):
        try:
            value = Decimal(text)
        except ArithmeticError:
            return "non_numeric"
        if value < 0:
            return "negative"
        return "out_of_range" if value >= Decimal("9999999999.995") else "ok"

    texts = [t for t in literals() if t]
    rows = money.with_price(spark.createDataFrame([(t,) for t in texts], "text string"), "text").withColumnRenamed(
        "price_status", "status").collect()
    assert {r["text"]: r["status"] for r in rows} == {t: expected(t) for t in texts}
    with localcontext(prec=200):
        for r in rows:
            if r["status"] == "ok":
                assert abs(r["price"] - Decimal(r["text"])) <= Decimal("5.1e-13")
