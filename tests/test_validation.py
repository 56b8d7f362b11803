from pricepulse.plans.catalog import FlatCatalog
from tests.builders import products


def verdict(spark, rows):
    return FlatCatalog(products(spark, rows)).verdicts.first().asDict()


def metrics(spark, rows):
    return {r["category"]: (float(r["avg_price"]), r["product_count"])
            for r in FlatCatalog(products(spark, rows)).metrics.collect()}


def test_padded_category_is_left_out_when_exact_name_exists(spark):
    assert metrics(spark, [("a", 10), (" a ", 30)]) == {"a": (10.0, 1)}


def test_padded_category_alone_fails(spark):
    v = verdict(spark, [(" a ", 30)])
    assert (v["error"], v["error_category"]) == ("category_without_products", "a")


def test_blank_category_fails_with_empty_name(spark):
    v = verdict(spark, [("a", 10), (" ", 30)])
    assert (v["error"], v["error_category"]) == ("category_without_products", "")


def test_number_category_never_matches(spark):
    v = verdict(spark, [("7", 10, "number")])
    assert (v["error"], v["error_category"]) == ("category_without_products", "7")


def test_zero_category_is_skipped_but_counted(spark):
    v = verdict(spark, [("a", 10), ("0", 30, "number")])
    assert v["valid"] and v["product_count"] == 2 and v["category_count"] == 2
    assert metrics(spark, [("a", 10), ("0", 30, "number")]) == {"a": (10.0, 1)}


def test_only_zero_category_means_no_categories(spark):
    assert verdict(spark, [("0", 30, "number")])["error"] == "no_categories"


def test_repeated_product_counts_twice(spark):
    assert metrics(spark, [("a", 10, "string", "same"), ("a", 10, "string", "same")]) == {"a": (10.0, 2)}


def test_earlier_rule_and_earlier_row_win(spark):
    v = verdict(spark, [("a", "-1", "string", None)])
    assert (v["error"], v["error_position"]) == ("missing_fields", 1)
    v = verdict(spark, [("a", 1), ("a", "-2"), ("a", 3, "string", None)])
    assert (v["error"], v["error_position"]) == ("negative_price", 2)


def test_missing_field_list_in_order(spark):
    df = FlatCatalog(products(spark, [(None, "", "null", None, "")])).normalized
    assert df.first()["missing"] == ["product_id", "title", "price_raw", "category"]


def test_title_none_text_is_present(spark):
    assert verdict(spark, [("a", 1, "string", "x", "None")])["valid"]


def test_long_matched_name_is_rejected(spark):
    name = "c" * 121
    v = verdict(spark, [(name, 1)])
    assert (v["error"], v["error_category"]) == ("category_too_long", name)


def test_copies_count_once(spark):
    df = products(spark, [("a", 10), ("a", 20)])
    cat = FlatCatalog(df.unionByName(df))
    assert metrics(spark, [("a", 10), ("a", 20)]) == {"a": (15.0, 2)}
    assert cat.metrics.first()["product_count"] == 2
