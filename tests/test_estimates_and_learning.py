"""Approximate, sampled, mined and learned results against brute-force answers."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from emporium.operators import approx, similarity
from emporium.plans import learning as jobs
from emporium.plans import reports as report_jobs
from emporium.plans.models import ModelSet


@pytest.fixture(scope="module")
def models(spark, sf001):
    return ModelSet.open(spark, sf001)


def test_approx_distinct_buyers_within_bounds(spark, sf001):
    estimates = {r["year_month"]: r["approx_buyers"] for r in jobs.approx_distinct_buyers_monthly(spark, sf001).collect()}
    exact = {r["year_month"]: r["buyers"] for r in report_jobs.monthly_kpi_summary(spark, sf001).collect()}
    assert set(estimates) == set(exact)
    for month, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(estimates[month] - n) <= allowed, month


def test_approx_distinct_ignores_repeated_rows(spark, models):
    once = approx.approx_distinct_buyers_monthly(models.stg_orders, models.stg_customers)
    twice = approx.approx_distinct_buyers_monthly(
        models.stg_orders.unionByName(models.stg_orders).repartition(3), models.stg_customers
    )
    assert sorted(once.collect()) == sorted(twice.collect())


def test_delivery_quantiles_within_rank_error(models):
    got = {r["customer_state"]: r for r in approx.approx_delivery_days_quantiles(models.int_orders_enriched).collect()}
    rows = (
        models.int_orders_enriched.where("order_status = 'delivered' AND order_delivered_customer_ts IS NOT NULL")
        .distinct().select("customer_state", "days_to_deliver").collect()
    )
    groups = {}
    for r in rows:
        groups.setdefault(r["customer_state"], []).append(r["days_to_deliver"])
    assert set(got) == set(groups)
    for state, values in groups.items():
        values.sort()
        n = len(values)
        assert got[state]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[state][col]]
            assert ranks, (state, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (state, col)


def test_top_products_rule(models):
    top = {r["product_id"]: r["est_rows"] for r in approx.top_products_by_rows(models.stg_order_items).collect()}
    exact = {r["product_id"]: r["count"] for r in models.stg_order_items.groupBy("product_id").count().collect()}
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    assert len(top) == 20
    for product, est in top.items():
        assert exact[product] <= est <= exact[product] + 0.001 * total
    for product, n in exact.items():
        if n > c20 + 0.001 * total:
            assert product in top


def test_stratified_sample(models):
    sample = approx.stratified_order_sample(models.int_orders_enriched, 0.1, 7)
    rows = sample.collect()
    again = approx.stratified_order_sample(models.int_orders_enriched.repartition(5), 0.1, 7).collect()
    assert sorted(rows) == sorted(again)
    assert len(set(rows)) == len(rows)
    population = (
        models.int_orders_enriched.where("order_id IS NOT NULL AND customer_state IS NOT NULL")
        .select("order_id", "customer_state").distinct()
    )
    assert sample.join(population, ["order_id", "customer_state"], "left_anti").count() == 0
    sizes = {r["customer_state"]: r["count"] for r in population.groupBy("customer_state").count().collect()}
    taken = {}
    for r in rows:
        taken[r["customer_state"]] = taken.get(r["customer_state"], 0) + 1
    for state, n in sizes.items():
        assert abs(taken.get(state, 0) - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1, state


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_match_brute_force(spark):
    # Made-up review texts: a few near copies among unrelated ones.
    texts = [
        "o produto chegou antes do prazo e muito bem embalado",
        "o produto chegou antes do prazo e muito bem embalado!",
        "O produto chegou antes do prazo, e muito bem embalado obrigado",
        "produto chegou antes do prazo muito bem embalado",
        "não recebi o produto até agora e ninguém responde",
        "não recebi o produto até agora e ninguém me responde",
        "gostei muito da compra recomendo a todos",
        "entrega rápida produto de ótima qualidade",
        "curto demais",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "review_comment_message string")
    sets = similarity.term_sets(df, "review_comment_message", 5)
    got = {(r["message_a"], r["message_b"]): r["similarity"] for r in similarity.near_duplicate_pairs(sets).collect()}
    term_sets = {r["text"]: frozenset(r["terms"]) for r in sets.collect()}
    truth = {}
    for a, b in itertools.combinations(sorted(term_sets), 2):
        j = _jaccard(term_sets[a], term_sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    assert truth, "the made-up texts must contain near copies"
    assert set(got) <= set(truth)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)
    for pair, j in got.items():
        assert j == pytest.approx(truth[pair])


def test_messages_meet_without_their_texts(spark):
    # Made-up messages of few common words, so that many meet without being near copies.
    words = "bom produto entrega prazo loja caro correio troca".split()
    texts = [" ".join(chosen) for size in (5, 6, 7) for chosen in itertools.combinations(words, size)]
    sets = similarity.term_sets(spark.createDataFrame([(t,) for t in texts], "m string"), "m", 5)
    pairs = similarity.near_duplicate_pairs(sets)
    truth = {(a, b) for a, b in itertools.combinations(sorted(texts), 2) if _jaccard(set(a.split()), set(b.split())) >= 0.8}
    got = {(r["message_a"], r["message_b"]) for r in pairs.collect()}
    assert got <= truth and len(got) >= 0.9 * len(truth)
    by_band = [line for line in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate explode" in line]
    assert by_band and not any("text#" in line for line in by_band)


def _auc(df, prob_col):
    return BinaryClassificationEvaluator(rawPredictionCol=prob_col, labelCol="label").evaluate(
        df.withColumn("label", F.col("label").cast("double"))
    )


def test_late_delivery_classifier_auc(spark, sf001):
    scored = jobs.late_delivery_classifier(spark, sf001).cache()
    assert scored.where("late_probability < 0 OR late_probability > 1").count() == 0
    assert _auc(scored, "late_probability") >= 0.70


def test_low_review_score_classifier_auc(spark, sf001):
    scored = jobs.low_review_score_classifier(spark, sf001).cache()
    assert scored.where("low_probability < 0 OR low_probability > 1").count() == 0
    assert _auc(scored, "low_probability") >= 0.60


def test_segments_cover_every_person(spark, sf001, models):
    segments = jobs.customer_segments_kmeans(spark, sf001)
    persons = report_jobs.customer_rfm(spark, sf001)
    assert segments.count() == persons.count()
    assert segments.select("segment").distinct().count() > 1
