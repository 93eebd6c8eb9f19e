"""Publishing the warehouse: layered databases, views, mart tables, checks, the nightly job.

Staging and intermediate models become persistent views defined by their SQL
text over catalog names, so they can be described and queried like tables;
the seven marts are written as replaced Parquet tables. The order fact is
aggregated from the written item fact, so the item lookups run once for both.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import intermediate, marts, quality, staging
from emporium.plans.models import (
    DEFAULT_BASE, INTERMEDIATE_MODELS, LAYER_OF, MART_MODELS, MODEL_DESCRIPTIONS, STAGING_MODELS, ModelSet,
)
from emporium.schemas import RAW_TABLES
from emporium.session import configure
from emporium.sources.catalog import (
    ensure_database, fresh_table, layer_database, point_table, publish_view, replace_table, replace_table_counted,
    table_comment,
)
from emporium.sources.files import ingest_folder

log = logging.getLogger(__name__)

# SQL text of each view model and the names its inputs are bound to.
VIEW_SQL = {
    "stg_customers": (staging.STG_CUSTOMERS, {"customers": "raw_customers"}),
    "stg_geolocation": (staging.STG_GEOLOCATION, {"geolocation": "raw_geolocation"}),
    "stg_orders": (staging.STG_ORDERS, {"orders": "raw_orders"}),
    "stg_order_items": (staging.STG_ORDER_ITEMS, {"order_items": "raw_order_items"}),
    "stg_order_payments": (staging.STG_ORDER_PAYMENTS, {"order_payments": "raw_order_payments"}),
    "stg_order_reviews": (staging.STG_ORDER_REVIEWS, {"order_reviews": "raw_order_reviews"}),
    "stg_order_status_events": (staging.STG_ORDER_STATUS_EVENTS, {"stg_orders": "stg_orders"}),
    "stg_sellers": (staging.STG_SELLERS, {"sellers": "raw_sellers"}),
    "stg_product_category_translation": (
        staging.STG_PRODUCT_CATEGORY_TRANSLATION,
        {"product_category_translation": "raw_product_category_translation"},
    ),
    "stg_products": (staging.STG_PRODUCTS, {"products": "raw_products"}),
    "int_orders_enriched": (
        intermediate.INT_ORDERS_ENRICHED, {"stg_orders": "stg_orders", "stg_customers": "stg_customers"},
    ),
    "int_order_items_enriched": (
        intermediate.INT_ORDER_ITEMS_ENRICHED,
        {
            "stg_order_items": "stg_order_items", "stg_products": "stg_products",
            "stg_product_category_translation": "stg_product_category_translation",
            "stg_sellers": "stg_sellers",
        },
    ),
    "int_customer_orders": (intermediate.INT_CUSTOMER_ORDERS, {"int_orders_enriched": "int_orders_enriched"}),
}

# Views whose every row becomes exactly one row of a mart, by that mart: counting the mart counts both.
COUNTED_AS_MART = {
    "stg_customers": "dim_customers", "stg_sellers": "dim_sellers", "stg_order_payments": "fct_payments",
    "int_order_items_enriched": "fct_order_items", "int_orders_enriched": "fct_orders",
}


@dataclass
class Warehouse:
    """Names of the raw and layer databases for one base name."""

    spark: SparkSession
    base: str = DEFAULT_BASE
    root: str | None = None
    built: dict[str, DataFrame] = field(default_factory=dict)

    def database(self, model: str) -> str:
        return layer_database(self.base, LAYER_OF[model])

    def qualified(self, name: str) -> str:
        """Catalog name of a raw table or model."""
        if name in RAW_TABLES:
            return f"`{self.base}`.`{name}`"
        return f"`{self.database(name)}`.`{name}`"

    def view_text(self, model: str) -> str:
        text, inputs = VIEW_SQL[model]
        return text.format(**{slot: self.qualified(name) for slot, name in inputs.items()})

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))


def register_raw_tables(spark: SparkSession, source_dir: str, base: str = DEFAULT_BASE) -> None:
    """Register the raw Parquet tables of ``source_dir`` in database ``base`` (no copy)."""
    ensure_database(spark, base)
    for name in RAW_TABLES:
        point_table(spark, f"{base}.{name}", f"{source_dir.rstrip('/')}/{name}.parquet")


def build_models(spark: SparkSession, base: str = DEFAULT_BASE, root: str | None = None) -> DataFrame:
    """Publish all twenty models from the raw tables in ``base`` as one full refresh.

    Views first (staging, then intermediate), then the seven marts. Any
    failure stops the build at that model. Returns (model_name,
    database_name, materialization, row_count).
    """
    configure(spark)
    wh = Warehouse(spark, base, root)
    views = STAGING_MODELS + INTERMEDIATE_MODELS
    for model in views:
        publish_view(spark, f"{wh.database(model)}.{model}", wh.view_text(model),
                     comment=MODEL_DESCRIPTIONS.get(model))
    # One job counts the views that no mart counts.
    counts = reduce(DataFrame.unionByName, [
        wh.table(m).agg(F.count(F.lit(1)).alias("n")).select(F.lit(m).alias("model"), "n")
        for m in views if m not in COUNTED_AS_MART
    ])
    counted = {r["model"]: r["n"] for r in counts.collect()}
    report = []
    marts_db = layer_database(base, "marts")

    def publish(model: str, df: DataFrame) -> DataFrame:
        written, rows = replace_table_counted(
            df, f"{marts_db}.{model}", root=root, comment=MODEL_DESCRIPTIONS.get(model)
        )
        report.append((model, marts_db, "table", rows))
        counted[model] = rows
        return written

    publish("dim_customers", marts.dim_customers(wh.table("stg_customers"), wh.table("int_customer_orders")))
    publish("dim_products", marts.dim_products(wh.table("stg_products"), wh.table("stg_product_category_translation")))
    publish("dim_sellers", marts.dim_sellers(wh.table("stg_sellers")))
    publish("dim_dates", marts.dim_dates(spark))
    items = publish("fct_order_items", marts.fct_order_items(wh.table("int_order_items_enriched")))
    publish("fct_payments", marts.fct_payments(wh.table("stg_order_payments")))
    publish("fct_orders", marts.fct_orders(
        wh.table("int_orders_enriched"), items, wh.table("stg_order_payments"), wh.table("stg_order_reviews"),
    ))
    report += [(m, wh.database(m), "view", counted[COUNTED_AS_MART.get(m, m)]) for m in views]
    order = {m: i for i, m in enumerate(STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS)}
    report.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(report, "model_name string, database_name string, materialization string, row_count bigint")


def check_published(spark: SparkSession, base: str = DEFAULT_BASE) -> DataFrame:
    """Run the declared checks on the published models; one row per check."""
    wh = Warehouse(spark, base)
    needed = {c.model for c in quality.DECLARED_CHECKS} | {
        c.parent_model for c in quality.DECLARED_CHECKS if c.parent_model
    }
    return quality.check_report(quality.DECLARED_CHECKS, {m: wh.table(m) for m in needed})


class DataTestsFailed(RuntimeError):
    """Raised after the check report is written when any check has failures."""


def run_checks(spark: SparkSession, base: str = DEFAULT_BASE, fail_on_error: bool = True) -> DataFrame:
    """Evaluate every check, write the report to ``<base>_marts.data_test_results``, then fail if any failed."""
    report = replace_table(check_published(spark, base), f"{layer_database(base, 'marts')}.data_test_results")
    failed = report.where("NOT passed").count()
    if failed and fail_on_error:
        raise DataTestsFailed(f"{failed} data checks failed; see {base}_marts.data_test_results")
    return report


def documented_model_comments(spark: SparkSession, base: str = DEFAULT_BASE) -> DataFrame:
    """Per documented model: its database and whether the catalog holds its description."""
    wh = Warehouse(spark, base)
    rows = []
    for model, text in MODEL_DESCRIPTIONS.items():
        stored = table_comment(spark, f"{wh.database(model)}.{model}")
        rows.append((model, wh.database(model), bool(stored) and stored == text))
    return spark.createDataFrame(rows, "model_name string, database_name string, has_comment boolean")


def publish_documented(spark: SparkSession, base: str = DEFAULT_BASE) -> DataFrame:
    """Publish the documented views with their descriptions and read the comments back."""
    wh = Warehouse(spark, base)
    for model in STAGING_MODELS + INTERMEDIATE_MODELS:
        publish_view(spark, f"{wh.database(model)}.{model}", wh.view_text(model),
                     comment=MODEL_DESCRIPTIONS.get(model))
    return documented_model_comments(spark, base)


def reload_tables(tables: dict[str, DataFrame], base: str = DEFAULT_BASE, root: str | None = None) -> DataFrame:
    """Replace tables of database ``base`` by a delivery whose columns may differ; report what changed.

    Each table is switched in one step, so readers find the old rows and columns or the new ones. Returns table_name,
    row_count and the names of removed, added and retyped columns, sorted; a new table has only added ones.
    """
    rows = []
    for table, df in tables.items():
        name = f"{base}.{table}"
        exists = df.sparkSession.catalog.tableExists(name)
        before = dict(fresh_table(df.sparkSession, name).dtypes) if exists else {}
        written, count = replace_table_counted(df, name, root=root, columns_may_change=True)
        after = dict(written.dtypes)
        rows.append((table, count, sorted(before.keys() - after.keys()), sorted(after.keys() - before.keys()),
                     sorted(c for c in before.keys() & after.keys() if before[c] != after[c])))
    return df.sparkSession.createDataFrame(
        rows, "table_name string, row_count bigint, columns_removed array<string>, "
              "columns_added array<string>, columns_retyped array<string>")


# Jobs over a folder of raw Parquet tables.

def build_warehouse_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the raw tables and publish all models into the 'ecommerce' layer databases."""
    register_raw_tables(spark, source_dir)
    return build_models(spark)


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the seventeen declared checks on the models built from ``source_dir``.

    The checks run on the model definitions in one job and the report is
    written to ``ecommerce_marts.data_test_results``.
    """
    models = ModelSet.open(spark, source_dir)
    needed = {c.model for c in quality.DECLARED_CHECKS} | {
        c.parent_model for c in quality.DECLARED_CHECKS if c.parent_model
    }
    report = quality.check_report(quality.DECLARED_CHECKS, {m: models.model(m) for m in needed})
    return replace_table(report, f"{layer_database(DEFAULT_BASE, 'marts')}.data_test_results")


def publish_documented_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the documented models with their descriptions; report what the catalog returns."""
    register_raw_tables(spark, source_dir)
    configure(spark)
    return publish_documented(spark)


STEPS = ("ingest", "build", "test")


def run_elt(
    spark: SparkSession,
    csv_dir: str,
    base: str = DEFAULT_BASE,
    prefix: str = "",
    suffix: str = "",
    root: str | None = None,
    retries: int = 1,
) -> DataFrame:
    """Ingest the CSV folder, build every model, run every check; one report row per step.

    A step that fails is retried ``retries`` times; if it still fails, later
    steps are 'not_run'. Every write replaces whole tables, so a rerun or a
    restart after a stop ends with the same tables. items: tables loaded,
    models built, or checks failed.
    """
    configure(spark)

    def ingest() -> int:
        return ingest_folder(spark, csv_dir, base, prefix, suffix, root=root).count()

    def build() -> int:
        return build_models(spark, base, root).count()

    def test() -> int:
        report = run_checks(spark, base, fail_on_error=False)
        failed = report.where("NOT passed").count()
        if failed:
            raise DataTestsFailed(failed)
        return 0

    results: list[tuple[str, str, int | None]] = []
    stopped = False
    for step, action in zip(STEPS, (ingest, build, test)):
        if stopped:
            results.append((step, "not_run", None))
            continue
        for attempt in range(retries + 1):
            try:
                results.append((step, "succeeded", action()))
                break
            except Exception as error:
                log.exception("step %s failed (attempt %d)", step, attempt + 1)
                if attempt == retries:
                    failed = int(error.args[0]) if isinstance(error, DataTestsFailed) else None
                    results.append((step, "failed", failed))
                    stopped = True
    return spark.createDataFrame(results, "step string, status string, items bigint")
