"""Saved Cafe24 admin API responses -> classified responses and records.

Each body is parsed once into a VARIANT (`try_parse_json`), which both
validates the JSON and lets later steps pull typed fields without declaring
the whole document. Invalid JSON (for example a body cut off mid-text) parses
to null; a valid body whose resource member is missing, null or of the wrong
kind is an API error body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck import schemas

OK = "ok"
ERROR = "error"
CORRUPT = "corrupt"


def vget(v, path: str, type_: str) -> Column:
    """Typed field of a VARIANT value; null when missing or not castable."""
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, path, type_)


def _member_items(doc: Column, resource: Column) -> Column:
    """The response's records as array<variant>: the resource's array, or a
    one-element array holding the 'product' object; null when absent or of
    the wrong kind."""
    product = vget(doc, "$.product", "map<string,variant>")
    branch = F.when(
        resource == "product",
        F.when(product.isNotNull(), F.array(vget(doc, "$.product", "variant"))),
    )
    for name in schemas.CAFE24_RESOURCES:
        if name != "product":
            branch = branch.when(resource == name, vget(doc, f"$.{name}", "array<variant>"))
    return branch


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per response: keys, outcome ('ok', 'error', 'corrupt'),
    records (element count, null unless ok) and items (array<variant>)."""
    doc = F.try_parse_json(F.col("body"))
    parsed = responses.select(
        "account_id", "run_date", "resource", "page_no", doc.alias("doc")
    ).select(
        "account_id",
        "run_date",
        "resource",
        "page_no",
        F.col("doc").isNull().alias("corrupt"),
        _member_items(F.col("doc"), F.col("resource")).alias("items"),
    )
    outcome = (
        F.when(F.col("corrupt"), F.lit(CORRUPT))
        .when(F.col("items").isNull(), F.lit(ERROR))
        .otherwise(F.lit(OK))
    )
    return parsed.select(
        "account_id",
        "run_date",
        "resource",
        "page_no",
        outcome.alias("outcome"),
        F.when(outcome == OK, F.size("items").cast("bigint")).alias("records"),
        "items",
    )


def json_resource_records(responses: DataFrame) -> DataFrame:
    """Classify every saved response and count its records."""
    return parse_responses(responses).select(
        "account_id", "run_date", "resource", "page_no", "outcome", "records"
    )


def resource_records(parsed: DataFrame, resource: str) -> DataFrame:
    """One row per record of the ok responses of `resource`:
    keys, pos (1-based position in the array) and the record as `rec`."""
    # The outer explode keeps the optimizer from inferring a size(items) > 0
    # filter below it, which would parse every body a second time in the scan.
    return (
        parsed.filter((F.col("resource") == resource) & (F.col("outcome") == OK))
        .select("account_id", "run_date", "page_no", F.posexplode_outer("items").alias("pos0", "rec"))
        .filter(F.col("pos0").isNotNull())
        .select(
            "account_id",
            "run_date",
            "page_no",
            (F.col("pos0") + 1).cast("int").alias("pos"),
            "rec",
        )
    )
