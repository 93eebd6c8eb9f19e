"""Business reports over the warehouse models.

Every report aggregates before it joins wherever the result allows, keeps
hot keys (the reseller person, the dominant seller, the largest state) inside
partial aggregations, and ranks or windows only over reduced rows.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import haversine_km, utc_date, whole_days, whole_hours, year_month
from emporium.operators.orders import order_persons, order_purchase_times
from emporium.operators.patterns import broadcast_if_bounded, previous_in_sequence, top_k_per_group
from emporium.schemas import TOTAL

RFM_REFERENCE = dt.datetime(2018, 10, 1, 0, 0, 0)

# Plausible coordinates of the country's zip prefixes; points outside are outliers.
LAT_BOUNDS = (-35.0, 6.0)
LNG_BOUNDS = (-75.0, -33.0)

# Zip prefixes are five-digit codes, so their centroid table has a fixed bound.
ZIP_CODE_SPACE = 100_000

DELAY_BUCKETS = ("early_7_plus", "early", "on_time", "late", "late_7_plus")


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(TOTAL)


def customer_rfm(
    staged_orders: DataFrame,
    staged_customers: DataFrame,
    payment_totals: DataFrame,
    reference: dt.datetime = RFM_REFERENCE,
) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (payments) per person."""
    per_order = (
        order_persons(staged_orders, staged_customers)
        .groupBy("customer_unique_id", "order_id")
        .agg(F.max("order_purchase_ts").alias("latest_ts"))
        .join(payment_totals, "order_id", "left")
    )
    return per_order.groupBy("customer_unique_id").agg(
        whole_days(F.max("latest_ts"), F.lit(reference)).cast("bigint").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum(F.coalesce(F.col("total_payment_amount"), F.lit(0).cast(TOTAL))).cast(TOTAL).alias("monetary"),
    )


def cohort_retention_monthly(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    active = (
        order_persons(staged_orders, staged_customers)
        .select("customer_unique_id", year_month("order_purchase_ts").alias("order_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))

    def month_index(c: str) -> Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return (
        active.join(cohorts, "customer_unique_id")
        .withColumn("month_offset", (month_index("order_month") - month_index("cohort_month")).cast("int"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_persons"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month", "month_offset", "active_persons",
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            (F.col("active_persons") / F.col("cohort_size")).cast("double").alias("retention"),
        )
    )


def customer_order_gaps(
    staged_orders: DataFrame, staged_customers: DataFrame, bucket_seconds: int = 3600
) -> DataFrame:
    """Whole hours between each person's consecutive orders (by time, then order_id)."""
    times = order_purchase_times(staged_orders).select("order_id", "purchase_ts")
    persons = order_persons(staged_orders, staged_customers).select("customer_unique_id", "order_id").distinct()
    seq = persons.join(times, "order_id")
    linked = previous_in_sequence(seq, "customer_unique_id", "purchase_ts", "order_id", bucket_seconds)
    return linked.where(F.col("previous_order_id").isNotNull()).select(
        "customer_unique_id", "order_id", "previous_order_id",
        whole_hours("previous_purchase_ts", "purchase_ts").cast("bigint").alias("gap_hours"),
    )


def zip_centroids(staged_geolocation: DataFrame) -> DataFrame:
    """Mean coordinate of the distinct in-country points of each zip prefix."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (
        staged_geolocation.where(
            lat.between(*LAT_BOUNDS) & lng.between(*LNG_BOUNDS)
            & F.col("geolocation_zip_code_prefix").isNotNull()
        )
        .select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
        .distinct()
    )
    return points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
    )


def seller_customer_distance(
    staged_items: DataFrame,
    staged_orders: DataFrame,
    staged_customers: DataFrame,
    staged_sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Haversine km between the seller's and the customer's zip centroids per item line.

    The centroid table is bounded by the zip code space, so it is broadcast
    after a size check and the hot zip prefixes never shuffle.
    """
    lookup = broadcast_if_bounded(centroids.select("zip_code_prefix", "lat", "lng"), ZIP_CODE_SPACE)
    order_zips = (
        staged_orders.select("order_id", "customer_id").where(F.col("order_id").isNotNull())
        .join(staged_customers.select("customer_id", "customer_zip_code_prefix"), "customer_id")
        .select("order_id", "customer_zip_code_prefix").distinct()
    )
    seller_zips = staged_sellers.select("seller_id", "seller_zip_code_prefix").distinct()
    lines = (
        staged_items.select("order_id", "order_item_id", "seller_id")
        .join(order_zips, "order_id")
        .join(seller_zips, "seller_id")
        .distinct()
    )
    c = lookup.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                      F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    s = lookup.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                      F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    return (
        lines.join(c, "customer_zip_code_prefix").join(s, "seller_zip_code_prefix")
        .select(
            "order_id", "order_item_id", "seller_id", "customer_zip_code_prefix",
            "seller_zip_code_prefix",
            F.when(F.col("customer_zip_code_prefix") == F.col("seller_zip_code_prefix"), F.lit(0.0))
            .otherwise(haversine_km("s_lat", "s_lng", "c_lat", "c_lng")).alias("distance_km"),
        )
    )


def freight_ratio_by_route(
    staged_items: DataFrame, orders_enriched: DataFrame, staged_sellers: DataFrame
) -> DataFrame:
    """Item rows, freight and mean freight-to-price ratio per seller-state to customer-state route."""
    order_states = (
        orders_enriched.where(F.col("customer_state").isNotNull())
        .select("order_id", "customer_state").distinct()
    )
    seller_states = (
        staged_sellers.where(F.col("seller_state").isNotNull())
        .select("seller_id", "seller_state").distinct()
    )
    price, freight = F.col("price_amount"), F.col("freight_amount")
    ratio = F.when(price.isNotNull() & freight.isNotNull() & (price > 0),
                   freight.cast("double") / price.cast("double"))
    return (
        staged_items.select("order_id", "seller_id", "price_amount", "freight_amount")
        .join(order_states, "order_id")
        .join(seller_states, "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("item_rows"),
            _money_sum("freight_amount").alias("freight_total"),
            F.avg(ratio).cast("double").alias("avg_freight_ratio"),
        )
    )


def top_sellers_per_state(staged_items: DataFrame, staged_sellers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue sellers of each seller state (ties by seller_id)."""
    revenue = staged_items.groupBy("seller_id").agg(F.sum("price_amount").alias("_rev"))
    sellers = (
        staged_sellers.where(F.col("seller_state").isNotNull())
        .select("seller_id", "seller_state").distinct()
        .join(revenue, "seller_id", "left")
        .select("seller_state", "seller_id",
                F.coalesce(F.col("_rev"), F.lit(0)).cast(TOTAL).alias("revenue"))
    )
    ranked = top_k_per_group(
        sellers, ["seller_state"], [F.col("revenue").desc(), F.col("seller_id").asc()], k, "seller_rank"
    )
    return ranked.select("seller_state", F.col("seller_rank").cast("int"), "seller_id", "revenue")


def monthly_revenue_by_category(items_enriched: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Item rows, orders, price and freight per purchase month and English category."""
    months = order_purchase_times(staged_orders).select("order_id", "year_month")
    return (
        items_enriched.select("order_id", "product_category_name_english", "price_amount", "freight_amount")
        .join(months, "order_id")
        .groupBy("year_month", "product_category_name_english")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("item_rows"),
            F.count_distinct("order_id").cast("bigint").alias("order_count"),
            _money_sum("price_amount").alias("price_total"),
            _money_sum("freight_amount").alias("freight_total"),
        )
    )


def top_categories_per_month(monthly_by_category: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` English categories with the highest item revenue in each month."""
    named = monthly_by_category.where(F.col("product_category_name_english").isNotNull()).select(
        "year_month", "product_category_name_english", "price_total"
    )
    ranked = top_k_per_group(
        named, ["year_month"],
        [F.col("price_total").desc_nulls_last(), F.col("product_category_name_english").asc()],
        k, "category_rank",
    )
    return ranked.select(
        "year_month", F.col("category_rank").cast("int"), "product_category_name_english", "price_total"
    )


def delay_bucket(days: Column) -> Column:
    return (
        F.when(days <= -7, "early_7_plus").when(days <= -1, "early").when(days == 0, "on_time")
        .when(days <= 6, "late").otherwise("late_7_plus")
    )


def review_score_vs_delivery_delay(staged_reviews: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Review count, mean score and low-score share per delivery delay bucket."""
    reviews = (
        staged_reviews.where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score").distinct()
    )
    delays = (
        orders_enriched.where(F.col("days_delivery_vs_estimate").isNotNull())
        .select("order_id", "days_delivery_vs_estimate").distinct()
    )
    return (
        reviews.join(delays, "order_id")
        .groupBy(delay_bucket(F.col("days_delivery_vs_estimate")).alias("delay_bucket"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("reviews"),
            F.avg("review_score").cast("double").alias("avg_score"),
            F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_score_share"),
        )
    )


def basket_size_distribution(staged_orders: DataFrame, staged_items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... distinct item lines, with their share."""
    orders = staged_orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    lines = staged_items.groupBy("order_id").agg(F.count_distinct("order_item_id").alias("_lines"))
    per_size = (
        orders.join(lines, "order_id", "left")
        .groupBy(F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )
    # The per-size table has one row per distinct basket size, so a global window is small.
    total = F.sum("orders").over(Window.partitionBy())
    return per_size.select("lines", "orders", (F.col("orders") / total).cast("double").alias("share"))


def payment_reconciliation(fact_orders: DataFrame) -> DataFrame:
    """Per order: item gross total, payments, their difference and a status."""
    per_order = (
        fact_orders.where(F.col("order_id").isNotNull())
        .select("order_id", "total_order_amount", "total_payment_amount").distinct()
    )
    amount, paid = F.col("total_order_amount"), F.col("total_payment_amount")
    diff = (paid - amount).cast(TOTAL)
    status = (
        F.when(amount.isNull() & paid.isNull(), "neither")
        .when(amount.isNull(), "no_items")
        .when(paid.isNull(), "no_payment")
        .when(diff == 0, "match")
        .when(diff > 0, "overpaid")
        .otherwise("underpaid")
    )
    return per_order.select(
        "order_id", "total_order_amount", "total_payment_amount",
        diff.alias("difference"), status.alias("status"),
    )


def untranslated_categories(
    raw_products: DataFrame, raw_translation: DataFrame, staged_items: DataFrame
) -> DataFrame:
    """Product categories with no English name, their products and item rows."""
    translated = raw_translation.select("product_category_name").where(
        F.col("product_category_name").isNotNull()
    ).distinct()
    products = (
        raw_products.where(F.col("product_category_name").isNotNull())
        .select("product_id", "product_category_name")
        .join(translated, "product_category_name", "left_anti")
    )
    counts = products.groupBy("product_category_name").agg(F.count(F.lit(1)).cast("bigint").alias("products"))
    item_rows = (
        staged_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(products.distinct(), "product_id")
        .groupBy("product_category_name").agg(F.sum("_n").cast("bigint").alias("item_rows"))
    )
    return counts.join(item_rows, "product_category_name", "left").select(
        "product_category_name", "products",
        F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint").alias("item_rows"),
    )


def seller_running_revenue(items_enriched: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Monthly item revenue per seller and its running total over the seller's months.

    The window runs over one row per (seller, month), so even the dominant
    seller's partition holds only as many rows as it has months.
    """
    months = order_purchase_times(staged_orders).select("order_id", "year_month")
    monthly = (
        items_enriched.select("order_id", "seller_id", "price_amount")
        .join(months, "order_id")
        .groupBy("seller_id", "year_month")
        .agg(F.coalesce(F.sum("price_amount"), F.lit(0)).cast(TOTAL).alias("month_revenue"))
    )
    running = Window.partitionBy("seller_id").orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cumulative_revenue", F.sum("month_revenue").over(running).cast(TOTAL))


def order_category_sets(items_enriched: DataFrame) -> DataFrame:
    """Per order: the sorted array of its distinct non-NULL English categories."""
    return (
        items_enriched.where(F.col("product_category_name_english").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name_english")).alias("categories"))
    )


def category_pair_cooccurrence(items_enriched: DataFrame) -> DataFrame:
    """Orders that hold both categories, per unordered pair of English categories.

    Pairs are formed inside each order's category set (bounded by the number of
    categories) with array functions, then counted with a partial aggregation.
    """
    sets = order_category_sets(items_enriched).where(F.size("categories") >= 2)
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "categories",
                    lambda a, i: F.transform(
                        F.slice("categories", i + 2, F.size("categories")),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(
        F.col("pair.category_a").alias("category_a"), F.col("pair.category_b").alias("category_b")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


# Terms are maximal runs of Unicode letters in the lower-cased text.
TERM_PATTERN = r"\p{L}+"


def message_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def review_text_terms_by_score(staged_reviews: DataFrame) -> DataFrame:
    """Reviews containing and total occurrences of each term, per review score.

    Each distinct review contributes one review hit per distinct term and one
    occurrence per term; both are exploded from the row's own term array, so
    the only shuffle is keyed by (score, term) and combined in every task
    before it moves. Message text never travels with the terms.
    """
    reviews = (
        staged_reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
        .select("review_id", "order_id", "review_score", "review_comment_message").distinct()
        .select("review_score", message_terms(F.col("review_comment_message")).alias("_terms"))
    )
    hits = reviews.select(
        "review_score", F.explode(F.array_distinct("_terms")).alias("term"),
        F.lit(1).alias("_review"), F.lit(0).alias("_occurrence"),
    )
    occurrences = reviews.select(
        "review_score", F.explode("_terms").alias("term"), F.lit(0).alias("_review"), F.lit(1).alias("_occurrence"),
    )
    return hits.unionByName(occurrences).groupBy("review_score", "term").agg(
        F.sum("_review").cast("bigint").alias("reviews"),
        F.sum("_occurrence").cast("bigint").alias("occurrences"),
    )


def approval_time_by_payment_type(staged_payments: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Approval hours per payment type: pairs, mean, interpolated median, maximum.

    ``percentile`` keeps one count per distinct hour value, which whole hours
    bound tightly, and merges partial buffers across tasks.
    """
    approvals = (
        orders_enriched.where(F.col("hours_to_approve").isNotNull())
        .select("order_id", "hours_to_approve").distinct()
    )
    pairs = (
        staged_payments.select("order_id", "payment_type")
        .join(approvals, "order_id").distinct()
    )
    return pairs.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("hours_to_approve").cast("double").alias("avg_hours"),
        F.percentile("hours_to_approve", 0.5).cast("double").alias("median_hours"),
        F.max("hours_to_approve").cast("bigint").alias("max_hours"),
    )


def monthly_kpi_summary(
    staged_orders: DataFrame,
    staged_customers: DataFrame,
    latest: DataFrame,
    item_totals: DataFrame,
    review_scores: DataFrame,
) -> DataFrame:
    """Orders, buyers, cancellations, order value and mean review score per purchase month."""
    months = order_purchase_times(staged_orders).select("order_id", "year_month")
    people = staged_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id"
    ).distinct()
    buyers = (
        staged_orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id").distinct()
        .join(people, "customer_id")
        .join(months, "order_id")
        .groupBy("year_month").agg(F.count_distinct("customer_unique_id").cast("bigint").alias("buyers"))
    )
    per_order = (
        months.join(latest.select("order_id", "order_status"), "order_id", "left")
        .join(item_totals.select("order_id", "total_order_amount"), "order_id", "left")
        .join(review_scores, "order_id", "left")
    )
    measures = per_order.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("order_status") == "canceled").cast("bigint").alias("canceled_orders"),
        F.sum(F.coalesce(F.col("total_order_amount"), F.lit(0).cast(TOTAL))).cast(TOTAL).alias("order_value"),
        F.avg("avg_review_score").cast("double").alias("avg_review_score"),
    )
    return measures.join(buyers, "year_month", "left").select(
        "year_month", "orders", F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        "canceled_orders", "order_value", "avg_review_score",
    )


# Milestone pairs that must be in order: (name, earlier column, later column).
TIMELINE_RULES = (
    ("approved_before_purchase", "order_purchase_ts", "order_approved_ts"),
    ("carrier_before_approved", "order_approved_ts", "order_delivered_carrier_ts"),
    ("delivered_before_carrier", "order_delivered_carrier_ts", "order_delivered_customer_ts"),
    ("delivered_before_purchase", "order_purchase_ts", "order_delivered_customer_ts"),
)


def order_timeline_anomalies(staged_orders: DataFrame) -> DataFrame:
    """Distinct (order_id, anomaly) for milestones strictly earlier than the one they follow."""
    found = F.array(*[
        F.when(F.col(later) < F.col(earlier), F.lit(name)) for name, earlier, later in TIMELINE_RULES
    ])
    return (
        staged_orders.where(F.col("order_id").isNotNull())
        .select("order_id", F.explode(F.array_compact(found)).alias("anomaly"))
        .distinct()
    )


def shipping_limit_compliance(staged_items: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Per seller: item lines whose order has a carrier pickup, and how many were picked up late."""
    pickups = (
        staged_orders.where(F.col("order_delivered_carrier_ts").isNotNull())
        .groupBy("order_id").agg(F.min("order_delivered_carrier_ts").alias("_pickup"))
    )
    return (
        staged_items.select("order_id", "seller_id", "shipping_limit_ts")
        .join(pickups, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if(F.col("_pickup") > F.col("shipping_limit_ts")).cast("bigint").alias("late_lines"),
        )
        .withColumn("late_share", (F.col("late_lines") / F.col("lines")).cast("double"))
    )


# Milestone names for the long form, in natural order, with their raw columns.
MILESTONES = (
    ("purchase", "order_purchase_timestamp"),
    ("approved", "order_approved_at"),
    ("delivered_carrier", "order_delivered_carrier_date"),
    ("delivered_customer", "order_delivered_customer_date"),
    ("estimated_delivery", "order_estimated_delivery_date"),
)


def order_milestones_long(raw_orders: DataFrame) -> DataFrame:
    """One row per distinct (order_id, milestone, milestone_ts) with a timestamp present."""
    renamed = raw_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", *[F.col(src).alias(name) for name, src in MILESTONES]
    )
    return (
        renamed.unpivot("order_id", [name for name, _ in MILESTONES], "milestone", "milestone_ts")
        .where(F.col("milestone_ts").isNotNull())
        .distinct()
    )


def customer_history_by_person(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Customer ids, orders and first and last purchase per person (customer_unique_id)."""
    people = staged_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id"
    ).distinct()
    return (
        staged_orders.select("order_id", "customer_id", "order_purchase_ts")
        .join(people, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("customer_id").cast("bigint").alias("customer_ids"),
            F.count_distinct("order_id").cast("bigint").alias("total_orders"),
            F.min("order_purchase_ts").alias("first_order_ts"),
            F.max("order_purchase_ts").alias("last_order_ts"),
        )
    )


def delivered_orders(orders_enriched: DataFrame) -> DataFrame:
    return orders_enriched.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_ts").isNotNull()
    ).distinct()


def delivery_performance_by_state_month(orders_enriched: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days and late share per purchase month and customer state."""
    late = F.when(F.col("days_delivery_vs_estimate") > 0, F.col("order_id"))
    return (
        delivered_orders(orders_enriched)
        .groupBy(year_month("order_purchase_ts").alias("year_month"), "customer_state")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("delivered_orders"),
            F.avg("days_to_deliver").cast("double").alias("avg_days_to_deliver"),
            F.count_distinct(late).cast("bigint").alias("late_orders"),
        )
        .withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))
    )


def seller_scorecard(items_enriched: DataFrame) -> DataFrame:
    """Item rows, orders, price and freight totals and mean price per seller id."""
    return items_enriched.groupBy("seller_id").agg(
        F.max("seller_state").alias("seller_state"),
        F.count(F.lit(1)).cast("bigint").alias("item_rows"),
        F.count_distinct("order_id").cast("bigint").alias("order_count"),
        _money_sum("price_amount").alias("price_total"),
        _money_sum("freight_amount").alias("freight_total"),
        (F.sum("price_amount").cast("double") / F.count("price_amount")).alias("avg_price"),
    )


def daily_revenue_calendar(calendar: DataFrame, staged_orders: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Orders placed and order value for every calendar day, zero on days without orders."""
    per_day = (
        order_purchase_times(staged_orders)
        .join(item_totals.select("order_id", "total_order_amount"), "order_id", "left")
        .groupBy(utc_date("purchase_ts").alias("date_day"))
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum(F.coalesce(F.col("total_order_amount"), F.lit(0).cast(TOTAL))).alias("_value"),
        )
    )
    return calendar.select("date_day", "day_of_week_num", "is_weekend").join(per_day, "date_day", "left").select(
        "date_day", "day_of_week_num", "is_weekend",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders_placed"),
        F.coalesce(F.col("_value"), F.lit(0)).cast(TOTAL).alias("order_value"),
    )


def payment_mix_monthly(staged_payments: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Payment rows, amounts, mean installments and value share per month and payment type."""
    months = order_purchase_times(staged_orders).select("order_id", "year_month")
    mix = (
        staged_payments.join(months, "order_id")
        .groupBy("year_month", "payment_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payment_rows"),
            _money_sum("payment_amount").alias("amount_total"),
            F.avg("payment_installments").cast("double").alias("avg_installments"),
        )
    )
    # One row per (month, type): the month window holds only a handful of rows.
    month_total = F.sum("amount_total").over(Window.partitionBy("year_month"))
    return mix.withColumn(
        "value_share",
        F.when(month_total != 0, F.col("amount_total").cast("double") / month_total.cast("double")),
    )


# Apostrophe characters that separate words in city names.
APOSTROPHES = ("'", "’", "ʼ")

# Distinct city spellings are few (bounded by the country's place names), so
# their canonical forms are computed once per spelling and broadcast back.
MAX_SPELLINGS = 2_000_000


def canonical_city(names: Column) -> Column:
    """NFKD without combining marks, lower case, apostrophes as spaces, blanks trimmed and collapsed.

    Spark SQL has no Unicode decomposition, so this is an Arrow-batched pandas
    UDF. The function is built here so it ships to Python workers by value.
    """
    apostrophes = APOSTROPHES

    def canonical(batch: pd.Series) -> pd.Series:
        import unicodedata

        def one(text: str) -> str:
            decomposed = unicodedata.normalize("NFKD", text)
            kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()
            for mark in apostrophes:
                kept = kept.replace(mark, " ")
            return " ".join(kept.split())

        return batch.map(one, na_action="ignore")

    return F.pandas_udf(canonical, "string")(names)


def city_name_normalization(staged_geolocation: DataFrame) -> DataFrame:
    """Spelling variants and rows per (zip prefix, canonical city name).

    Rows are first reduced to one per (zip, spelling); only the distinct
    spellings pass through Python, then rejoin the reduced rows.
    """
    per_spelling = staged_geolocation.groupBy(
        "geolocation_zip_code_prefix", F.col("geolocation_city").alias("city")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    spellings = per_spelling.select("city").where(F.col("city").isNotNull()).distinct()
    canon = broadcast_if_bounded(
        spellings.select("city", canonical_city(F.col("city")).alias("canonical_city")), MAX_SPELLINGS
    )
    return (
        per_spelling.join(canon, "city", "left")
        .groupBy("geolocation_zip_code_prefix", "canonical_city")
        .agg(
            F.count("city").cast("bigint").alias("variants"),
            F.sum("_rows").cast("bigint").alias("row_count"),
        )
    )


def review_response_time(staged_reviews: DataFrame) -> DataFrame:
    """Answered reviews, mean and longest whole hours to answer, per creation month and score."""
    answered = (
        staged_reviews.where(F.col("review_answer_ts").isNotNull() & F.col("review_creation_ts").isNotNull())
        .select("review_id", "order_id", "review_score", "review_creation_ts", "review_answer_ts").distinct()
        .withColumn("_hours", whole_hours("review_creation_ts", "review_answer_ts"))
    )
    return answered.groupBy(year_month("review_creation_ts").alias("year_month"), "review_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("_hours").cast("double").alias("avg_hours_to_answer"),
        F.max("_hours").cast("bigint").alias("max_hours_to_answer"),
    )


def seller_delivery_performance(staged_items: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Per seller: delivered orders, mean days against the estimate, late orders and their share.

    Each (seller, order) pair counts once however many lines it has; the
    distinct counts aggregate on (seller, order) first, so the dominant
    seller is spread over many tasks.
    """
    delivered = (
        delivered_orders(orders_enriched)
        .select("order_id", "days_delivery_vs_estimate").distinct()
    )
    pairs = staged_items.select("seller_id", "order_id").distinct().join(delivered, "order_id")
    late = F.when(F.col("days_delivery_vs_estimate") > 0, F.col("order_id"))
    return (
        pairs.groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("delivered_orders"),
            F.avg("days_delivery_vs_estimate").cast("double").alias("avg_days_vs_estimate"),
            F.count_distinct(late).cast("bigint").alias("late_orders"),
        )
        .withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))
    )
