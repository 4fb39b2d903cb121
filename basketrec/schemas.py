"""Declared schemas of the source tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _struct(("department_id", L), ("department", S))
AISLES = _struct(("aisle_id", L), ("aisle", S))
PRODUCTS = _struct(("product_id", L), ("product_name", S), ("aisle_id", L), ("department_id", L))
USER_ORDERS = _struct(
    ("order_id", L), ("user_id", L), ("eval_set", S), ("order_number", I),
    ("order_dow", I), ("order_hour_of_day", I), ("days_since_prior_order", D),
)
ORDER_PRODUCT = _struct(("order_id", L), ("product_id", L), ("add_to_cart_order", I), ("reordered", I))
RECOMMENDATION = _struct(("user_id", L), ("product_id", L), ("recommendation_count", I))
FEATURE_OBJECTS = _struct(
    ("object_key", S), ("size_bytes", L), ("last_modified", TS), ("etag", S), ("storage_class", S),
)
LOOKUP_REQUESTS = _struct(
    ("request_id", L), ("received_at", TS), ("sent_at", TS), ("user_id", S), ("user_agent", S),
)

SOURCE_TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "aisles": AISLES,
    "products": PRODUCTS,
    "user_orders": USER_ORDERS,
    "order_product": ORDER_PRODUCT,
    "recommendation": RECOMMENDATION,
    "feature_objects": FEATURE_OBJECTS,
    "lookup_requests": LOOKUP_REQUESTS,
}

# The 16-column user-by-product feature table, in its stored column order.
FEATURES = _struct(
    ("product_id", L), ("user_id", L),
    ("max_order_number", I), ("sum_days_since_prior_order", D), ("avg_days_since_prior_order", D),
    ("total_products_by_userid", L), ("total_distinct_products_by_userid", L), ("user_reorder_ratio", D),
    ("total_orders_by_userprod", L), ("min_ordernumber_byuserprod", I), ("max_ordernumber_byuserprod", I),
    ("avg_addtocart_byuserprod", D),
    ("total_products_by_productid", L), ("total_reordered", L),
    ("product_seq_time_1", L), ("product_seq_time_2", L),
)

# The five feature columns the modelling job reads.
MODELLING_COLUMNS = ["user_id", "product_id", "user_reorder_ratio", "product_seq_time_1", "product_seq_time_2"]

RATINGS = _struct(("user_id", L), ("product_id", L), ("rating", D))

# One recommendation list per user, keyed by the user id as text.
LISTS = _struct(("user_id", S), ("products", T.ArrayType(L, True)))
