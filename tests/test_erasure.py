"""Personal data of inactive persons is gone from both tables and their storage; the rows are made up for the test."""

from emporium.plans import erasure
from emporium.sources import catalog, cleanup

CUTOFF = "2017-07-01 00:00:00"


def load(spark, base):
    customers = [("c1", "old", 11, "Rio", "RJ"), ("c1", "old", 11, "Rio", "RJ"), ("c2", "new", 22, "Natal", "RN"), ("c3", "new", 22, "Natal", "RN"),
                 ("c4", "never", 33, None, None), ("c5", None, 44, "Belém", "PA"), ("c6", "edge", 55, "Recife", "PE")]
    orders = [("o1", "c1", "2017-06-30 23:59:59"), ("o2", "c2", "2017-01-01 00:00:00"), ("o3", "c3", "2018-01-01 00:00:00"),
              ("o5", "c5", "2016-10-10 00:00:00"), ("o6", "c6", CUTOFF), ("both", "c1", "2017-02-02 00:00:00"), ("both", "c2", "2017-02-02 00:00:00"), ("o7", None, CUTOFF)]
    reviews = [(f"r{i}", order, 3, "title", f"words of {order}") for i, (order, _, _) in enumerate(orders)] + [("r9", "unknown", 1, None, "x")]
    frames = {
        "raw_customers": spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix long, customer_city string, customer_state string"),
        "raw_orders": spark.createDataFrame(orders, "order_id string, customer_id string, at string").selectExpr("order_id", "customer_id", "cast(at as timestamp) order_purchase_timestamp"),
        "raw_order_reviews": spark.createDataFrame(reviews, "review_id string, order_id string, review_score long, review_comment_title string, review_comment_message string")}
    for _ in range(2):
        for name, rows in frames.items():
            catalog.replace_table(rows, f"{base}.{name}", columns_may_change=True)
    return customers


def test_inactive_persons_are_erased(spark):
    customers = load(spark, "erased")
    for _ in range(2):
        found = erasure.anonymize_inactive(spark, CUTOFF, "erased")
        gone = {"old", "never"}
        expected = [(c, None, None, None, s) if p in gone else (c, p, z, t, s) for c, p, z, t, s in customers]
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
        reviews = {r.order_id: r for r in spark.table("erased.raw_order_reviews").collect()}
        assert [o for o, r in reviews.items() if r.review_comment_message is None] == ["o1"]
        assert reviews["o1"].review_comment_title is None and reviews["o1"].review_score == 3
        for name in ("raw_customers", "raw_order_reviews"):
            assert len(cleanup.stored_versions(spark, f"erased.{name}")) == 1
