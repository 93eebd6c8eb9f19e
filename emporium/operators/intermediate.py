"""Intermediate models: staged tables joined and measured.

All joins are left outer on one equality, so NULL keys never match and a key
repeated on the right repeats the left row. No join is hinted: the small
translation lookup is broadcast by Spark's own size estimate, and the other
lookups grow with the data and are left to adaptive execution, which also
splits a skewed key such as the dominant seller.

Like staging, each model is SQL text with named inputs, usable over
DataFrames or, with catalog names, as a persistent view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.staging import run_model

# Durations count elapsed time truncated toward zero (timestampdiff), not
# calendar boundaries; the session zone is pinned to UTC.
INT_ORDERS_ENRICHED = """
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       o.order_status, o.order_purchase_ts, o.order_approved_ts, o.order_delivered_carrier_ts,
       o.order_delivered_customer_ts, o.order_estimated_delivery_ts,
       timestampdiff(HOUR, o.order_purchase_ts, o.order_approved_ts) AS hours_to_approve,
       timestampdiff(DAY, o.order_purchase_ts, o.order_delivered_customer_ts) AS days_to_deliver,
       timestampdiff(DAY, o.order_estimated_delivery_ts, o.order_delivered_customer_ts)
           AS days_delivery_vs_estimate
FROM {stg_orders} o
LEFT JOIN {stg_customers} c ON o.customer_id = c.customer_id
"""

INT_ORDER_ITEMS_ENRICHED = """
SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name,
       t.product_category_name_english, p.product_weight_g, p.product_length_cm,
       p.product_height_cm, p.product_width_cm, i.seller_id, s.seller_city, s.seller_state,
       i.shipping_limit_ts, i.price_amount, i.freight_amount,
       i.price_amount + i.freight_amount AS gross_item_amount
FROM {stg_order_items} i
LEFT JOIN {stg_products} p ON i.product_id = p.product_id
LEFT JOIN {stg_product_category_translation} t
       ON p.product_category_name = t.product_category_name
LEFT JOIN {stg_sellers} s ON i.seller_id = s.seller_id
"""

# Distinct counts plan as a two-level aggregation whose first shuffle is on
# (customer_id, order_id), so one hot key never lands whole in one task.
INT_CUSTOMER_ORDERS = """
SELECT customer_id,
       count(DISTINCT order_id) AS total_orders,
       min(order_purchase_ts) AS first_order_ts,
       max(order_purchase_ts) AS last_order_ts
FROM {int_orders_enriched}
GROUP BY customer_id
"""


def int_orders_enriched(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """One row per staged order with the buyer's identity, location and three durations."""
    return run_model(INT_ORDERS_ENRICHED, stg_orders=staged_orders, stg_customers=staged_customers)


def int_order_items_enriched(
    staged_items: DataFrame,
    staged_products: DataFrame,
    staged_translation: DataFrame,
    staged_sellers: DataFrame,
) -> DataFrame:
    """One row per staged item line with product, English category, seller and gross amount."""
    return run_model(
        INT_ORDER_ITEMS_ENRICHED,
        stg_order_items=staged_items,
        stg_products=staged_products,
        stg_product_category_translation=staged_translation,
        stg_sellers=staged_sellers,
    )


def int_customer_orders(orders_enriched: DataFrame, key: str = "customer_id") -> DataFrame:
    """Order count and first and last purchase per ``key``, over orders of every status.

    The default key is the order-level customer_id; ``key="customer_unique_id"``
    gives the history per person instead.
    """
    if key == "customer_id":
        return run_model(INT_CUSTOMER_ORDERS, int_orders_enriched=orders_enriched)
    return orders_enriched.groupBy(key).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.min("order_purchase_ts").alias("first_order_ts"),
        F.max("order_purchase_ts").alias("last_order_ts"),
    )
