"""Landed JSON catalog bodies: structural checks and element rows.

A landing is a distinct ``(run_id, fetched_at)``; shipped copies of a body row
are dropped once.  One body is one JSON array, which cannot be split, so a
body is the unit of parallelism: many bodies spread over many tasks.

Structure and types come from a variant parse.  The text of numbers is read
from a copy of the body in which they are quoted, which keeps their written
form (``19.90``, ``1e2``) for the raw-price text and exact arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.functions import json_values as J
from pricepulse.functions import money
from pricepulse.functions.text import is_missing, strip_ws
from pricepulse.operators.products import missing_fields

MALFORMED = "malformed_payload"
NOT_AN_ARRAY = "not_an_array"
EMPTY_BATCH = "empty_batch"
NOT_AN_OBJECT = "not_an_object"
OK = "ok"

LANDING = ["run_id", "fetched_at"]
CHECKS = ["verdict", "bad_position"]
TITLE_CHARS = 200
VARIANT_BYTES = 64 << 20  # a larger body may not fit one variant


def distinct_landings(payloads: DataFrame) -> DataFrame:
    """One row per ``(run_id, fetched_at)``; copies of a body row collapse."""
    return payloads.select("run_id", "source_endpoint", "fetched_at", "body").distinct()


def with_parsed(landings: DataFrame) -> DataFrame:
    """Add ``doc`` (variant), ``elements`` (null unless an array) and ``malformed``.

    A body too large for one variant has no ``doc``; it is parsed element by
    element.
    """
    parts = F.transform(J.element_texts(F.col("body")), J.parse_body)
    by_element = F.when(F.octet_length("body") > VARIANT_BYTES, F.when(F.forall(parts, lambda v: v.isNotNull()), parts))
    doc = F.col("doc")
    return (landings.withColumn("doc", J.parse_body(F.col("body")))
            .withColumn("elements", F.when(doc.isNotNull(), J.as_array(doc)).otherwise(by_element))
            .withColumn("malformed", doc.isNull() & F.col("elements").isNull()))


def _is_object(v):
    return F.schema_of_variant(v).startswith("OBJECT")


def with_checks(parsed: DataFrame) -> DataFrame:
    """Add the structural ``verdict`` of each landing: the first of malformed, not an
    array, empty, a non-object element (with its smallest 1-based position), else ok."""
    elements = F.col("elements")
    bad_positions = F.filter(
        F.transform(elements, lambda x, i: F.when(~_is_object(x), i + 1)), lambda p: p.isNotNull())
    verdict = (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(elements.isNull(), F.lit(NOT_AN_ARRAY))
        .when(F.size(elements) == 0, F.lit(EMPTY_BATCH))
        .when(F.col("bad_position").isNotNull(), F.lit(NOT_AN_OBJECT))
        .otherwise(F.lit(OK))
    )
    # The position is a column of its own, so that the elements are inspected once.
    return parsed.withColumn("bad_position", F.array_min(bad_positions).cast("bigint")).withColumns({
        "verdict": verdict, "element_count": F.when(elements.isNotNull(), F.size(elements)).cast("bigint")})


def payload_checks(parsed: DataFrame) -> DataFrame:
    """The structural verdict of each landing, without its body."""
    return with_checks(parsed).select(*LANDING, "source_endpoint", "verdict", "bad_position", "element_count")


_FIELDS = ["id", "title", "price", "category"]


def element_rows(parsed: DataFrame) -> DataFrame:
    """One row per array element with the four fields the job reads.

    Columns: landing keys, ``position`` (1-based), ``element_type``, and for
    each of id, title, price and category its variant value, JSON type
    (``absent`` when the key is missing) and text.
    """
    literals = F.transform(J.element_texts(J.with_quoted_numbers(F.col("body"))),
                           lambda text: F.from_json(text, "map<string,string>"))
    return _element_rows(parsed.where(F.col("elements").isNotNull()), literals, F.posexplode,
                         F.schema_of_variant("el"), [*LANDING, "source_endpoint"])


def _needs_written_form(element: Column) -> Column:
    """Whether a number's written form may change a verdict or a metric.

    It names a category, and it is exact where the variant holds a price as a double.
    """
    return (~F.schema_of_variant(J.field(element, "category")).isin("STRING", "VOID")
            | (F.schema_of_variant(J.field(element, "price")) == F.lit("DOUBLE")))


def checked_element_rows(parsed: DataFrame) -> DataFrame:
    """The element rows of each body that passes the checks, and one row without an element for any other.

    Each row has the body's ``verdict`` and ``bad_position``, so that one parse gives
    the checks and the products.  Numbers have the same value as in ``element_rows``, but
    keep their written form only in bodies where it matters.
    """
    passed = with_checks(parsed).withColumn("elements", F.when(F.col("verdict") == F.lit(OK), F.col("elements")))
    literals = F.when(F.exists("elements", _needs_written_form), J.object_texts(J.with_quoted_numbers(F.col("body"))))
    return _element_rows(passed, F.coalesce(literals, F.array().cast("array<map<string,string>>")), F.posexplode_outer,
                         F.when(F.col("el").isNotNull(), F.lit("OBJECT")), [*LANDING, "source_endpoint", *CHECKS])


def _element_rows(parsed: DataFrame, literals: Column, explode: Callable[[Column], Column], schema: Column,
                  keys: list[str]) -> DataFrame:
    # Zip each element with its own literal map before exploding, so an
    # element row never carries the whole body's parse (which would copy a
    # body once per element).
    exploded = (
        parsed
        .select(*keys, explode(F.arrays_zip(F.col("elements").alias("el"), literals.alias("lit"))).alias("pos", "pair"))
        .select(*keys, "pos", F.col("pair.el").alias("el"), F.col("pair.lit").alias("lit"))
    )
    # Each step below reads plain columns of the step before, so every
    # variant is inspected once and the expression trees stay small.
    located = exploded.select(
        *keys, "el", "lit",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        schema.alias("el_schema"),
    )
    is_obj = F.col("el_schema").startswith("OBJECT")
    fields = located.select(
        *keys, "position",
        J.type_of_schema(F.col("el_schema"), F.col("el").isNull()).alias("element_type"),
        is_obj.alias("is_obj"),
        *[F.when(is_obj, J.field(F.col("el"), name)).alias(f"{name}_v") for name in _FIELDS],
        *[F.try_element_at(F.col("lit"), F.lit(name)).alias(f"{name}_lit") for name in _FIELDS],
    )
    typed = fields.select(
        *fields.columns,
        *[J.json_type(F.col(f"{name}_v")).alias(f"{name}_jt") for name in _FIELDS],
    )
    cols = [*keys, "position", "element_type"]
    for name in _FIELDS:
        value, vtype = F.col(f"{name}_v"), F.col(f"{name}_jt")
        cols += [
            value,
            F.when(F.col("is_obj"), F.coalesce(vtype, F.lit("absent"))).alias(f"{name}_type"),
            J.text_of(value, vtype, F.col(f"{name}_lit")).alias(f"{name}_text"),
        ]
    return typed.select(*cols)


def _title() -> Column:
    """The title cut to 200 characters, ``None`` for JSON null and ``''`` when absent."""
    return (
        F.when(F.col("element_type") != F.lit("object"), F.lit(None).cast("string"))
        .when(F.col("title_type") == F.lit("absent"), F.lit(""))
        .otherwise(F.substring(J.python_text(F.col("title_v"), F.col("title_type"), F.col("title_text")), 1, TITLE_CHARS))
    )


def payload_products(elements: DataFrame) -> DataFrame:
    """Ordered product rows of each array body, fields as the job reads them.

    Fields other than the title are null when absent or JSON null.
    """
    return elements.select(
        *LANDING, "position", "element_type",
        F.col("id_text").alias("product_id"),
        _title().alias("title"),
        F.col("price_text").alias("price_raw"),
        F.col("category_text").alias("category"),
        F.col("category_type"),
    )


def _objects(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("element_type") == F.lit("object"))


def _priced(objects: DataFrame) -> DataFrame:
    return money.with_price(objects, "price_text", F.col("price_type").isin("string", "number"))


def priced_products(elements: DataFrame) -> DataFrame:
    """The products of array bodies with title, category and parsed price."""
    text = F.col("category_text")
    return _priced(_objects(elements)).select(
        "run_id", F.col("fetched_at").alias("landed_at"), "position", F.col("id_text").alias("product_id"),
        _title().alias("title"), text.alias("category"), "category_type", "price_status", "price",
        ((F.col("category_type") == F.lit("string")) & (text == strip_ws(text))).alias("cat_exact"))


def normalize_payload_products(elements: DataFrame) -> DataFrame:
    """Element rows in the normalized product shape used by validation.

    The landing time column is named ``landed_at`` here so that flattened and
    JSON landings share one set of operators.
    """
    return _normalized(_objects(elements))


def normalize_checked_products(elements: DataFrame) -> DataFrame:
    """The same for ``checked_element_rows``, with the checks; a row without an element stays."""
    return _normalized(elements, CHECKS)


def _normalized(elements: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    ctype = F.col("category_type")
    ctext = F.col("category_text")
    present = ~ctype.isin("absent", "null")
    name = F.when(present, strip_ws(J.python_text(F.col("category_v"), ctype, ctext)))
    title_missing = (F.col("title_type") == F.lit("absent")) | (F.col("title_text") == F.lit(""))
    return _priced(elements).select(
        "run_id", F.col("fetched_at").alias("landed_at"), "position", "source_endpoint", *more,
        F.col("id_text").alias("product_id"),
        name.alias("cat_name"),
        J.is_truthy(F.col("category_v"), ctype, ctext).alias("cat_truthy"),
        ((ctype == F.lit("string")) & (ctext == strip_ws(ctext))).alias("cat_exact"),
        "price_status",
        "price",
        missing_fields(is_missing("id_text"), title_missing, is_missing("price_text"), ~present | (ctext == F.lit(""))).alias("missing"),
    )
