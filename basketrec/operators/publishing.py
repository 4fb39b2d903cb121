"""Turning recommendation lists into table rows, loading only new pairs, and serving lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECOMMENDATION_KEYS = ["user_id", "product_id"]
OK = 200


def flatten_recommendations(lists: DataFrame) -> DataFrame:
    """One (user_id, product_id, 0) row per list entry; position is dropped, an empty list gives nothing."""
    return lists.select(F.col("user_id").cast("long").alias("user_id"), F.explode("products").alias("product_id"),
                        F.lit(0).cast("int").alias("recommendation_count"))


def insert_if_absent(incoming: DataFrame, existing: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Incoming rows whose key the existing table does not hold, once per key.

    Existing rows are never touched; appending the result and running again
    yields nothing, so the load is safe to repeat.
    """
    keys = keys or RECOMMENDATION_KEYS
    present = existing.select(*keys)
    return incoming.dropDuplicates(keys).join(present, keys, "left_anti")


def load_result(existing: DataFrame, incoming: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The table after an insert-if-absent load: every existing row as it was, plus the new keys."""
    return existing.unionByName(insert_if_absent(incoming, existing, keys))


def stale_rows(table: DataFrame, current: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of the table whose key the current lists do not hold (repeated rows stay repeated)."""
    keys = keys or RECOMMENDATION_KEYS
    return table.join(current.select(*keys), keys, "left_anti")


def recommendations_with_names(lists: DataFrame, products: DataFrame, aisles: DataFrame,
                               departments: DataFrame) -> DataFrame:
    """Each list entry with its 1-based position and the product's name, aisle and department as stored."""
    entries = lists.select(F.col("user_id").cast("long").alias("user_id"),
                           F.posexplode("products").alias("pos", "product_id"))
    named = (entries.join(products, "product_id", "left")
             .join(aisles, "aisle_id", "left").join(departments, "department_id", "left"))
    return named.select("user_id", (F.col("pos") + 1).cast("int").alias("position"), "product_id", "product_name",
                        "aisle", "department")


def lookup_responses(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Answer each request row with the list whose key equals its raw user header exactly.

    An unknown, malformed, empty or missing header is a miss: status 200 with
    ``{"products": null}``. Repeated request rows get repeated answers.
    """
    keyed = lists.select(F.col("user_id").alias("list_user"), "products")
    joined = requests.join(keyed, requests["user_id"] == keyed["list_user"], "left")
    body = F.to_json(F.struct("products"), {"ignoreNullFields": "false"})
    return joined.select("request_id", F.lit(OK).cast("int").alias("status_code"), body.alias("body"))
