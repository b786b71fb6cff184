"""Evaluate models against holdout data and simple baselines."""

import re
from collections import Counter, defaultdict
from datetime import date
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tests.build import ordered, create_raw_df
from tests.compare import fetch_sql_rows, watching_writes
from tillbook.cli import main
from tillbook.models import prices, queries
from tillbook.models.feedback import accuracy, discover_complaints
from tillbook.models.recommendations import recommend
from tillbook.plans.sales.prepare import flag_quantities, parse_dates
from tillbook.session import run_concurrently
from tillbook.sources.tables import read_raw


def roc_auc(predictions: pd.DataFrame, label: str) -> float:
    """Return the ROC AUC: the probability that a positive row outranks a negative one."""
    assert predictions["probability"].between(0, 1).all()
    positives = predictions[label].sum()
    mean_rank = predictions["probability"].rank()[predictions[label]].mean()
    return (mean_rank - (positives + 1) / 2) / (len(predictions) - positives)


def write_with_modified_holdout(
    spark, data_dir, out_dir, table, is_holdout, column, value
) -> str:
    """Copy a raw table, overwriting `column` in the holdout rows, and return the directory."""
    modified_col = when(expr(is_holdout), value).otherwise(col(column))
    df = read_raw(spark, data_dir, table).withColumn(column, modified_col)
    df.write.parquet(f"{out_dir}/{table}.parquet")
    return str(out_dir)


# Each case: classifier, label column, minimum ROC AUC, and a change that alters the holdout labels.
CLASSIFIERS = [
    (
        queries.negative_feedback_model,
        "complained",
        0.72,
        ("raw_sales", "data >= '2026-02'", "feedback_cliente", None),
    ),
    (
        queries.repeat_purchase_model,
        "bought_again",
        0.65,
        ("raw_sales", "data >= '2026'", "id_cliente", None),
    ),
    (
        queries.late_payment_model,
        "late",
        0.68,
        ("raw_payments", "run_date >= '2026-12-01'", "data_pagamento", "2020-01-01"),
    ),
]


@pytest.mark.parametrize(("model", "label", "least_area", "change"), CLASSIFIERS)
def test_classifier_meets_min_auc_without_label_leakage(
    spark, medium_dir, tmp_path, model, label, least_area, change
):
    data_dirs = medium_dir, write_with_modified_holdout(
        spark, medium_dir, tmp_path, *change
    )
    results = run_concurrently(
        spark, [partial(model, spark, data_dir) for data_dir in data_dirs]
    )
    original_pdf, modified_pdf = (df.toPandas() for df in results)
    assert roc_auc(original_pdf, label) >= least_area

    merged_pdf = original_pdf.merge(
        modified_pdf, on=original_pdf.columns[0], validate="one_to_one"
    )
    assert merged_pdf[f"{label}_x"].sum() > merged_pdf[f"{label}_y"].sum()
    assert np.allclose(
        merged_pdf["probability_x"], merged_pdf["probability_y"], atol=1e-6
    )


def test_late_payment_model_meets_min_auc_without_last_training_month(
    spark, medium_dir, tmp_path
):
    payments_df = read_raw(spark, medium_dir, "raw_payments").where(
        "month(run_date) != 11"
    )
    payments_df.write.parquet(f"{tmp_path}/raw_payments.parquet")
    predictions = queries.late_payment_model(spark, str(tmp_path)).toPandas()
    assert roc_auc(predictions, "late") >= 0.68


def test_price_model_predicts_zero_for_free_product(spark, tmp_path):
    rows = [
        {"produto": name, "valor_unitario": price}
        for name, price in (("a", 0.0), ("b", 50.0))
    ]
    prices.train(create_raw_df(spark, "raw_sales", rows), str(tmp_path))
    predicted = ordered(
        prices.predict(create_raw_df(spark, "raw_sales", rows), str(tmp_path)),
        "predicted",
    )
    assert np.allclose(predicted, [[0], [50]])


def test_price_model_beats_product_mean_baseline(spark, medium_dir):
    means = fetch_sql_rows(
        """SELECT produto, avg(valor_unitario) FROM sales
        WHERE coalesce(day(sold_at), 1) NOT IN (10, 20, 30) GROUP BY ALL""",
        medium_dir,
    )
    pdf = queries.price_imputation_model(spark, medium_dir).toPandas()
    assert np.isfinite(pdf["predicted"]).all() and (pdf["predicted"] >= 0).all()
    pdf = pdf.assign(mean=pdf["produto"].map(dict(means))).dropna(
        subset=["actual", "mean"]
    )
    errors = pdf[["predicted", "mean"]].sub(pdf["actual"], axis=0).abs().mean()
    assert errors["predicted"] <= 0.9 * errors["mean"]


def test_forecast_beats_constant_baseline(spark, large_dir):
    pdf = queries.revenue_model_forecast(spark, large_dir).toPandas()
    assert (pdf.groupby("estado").size() == 12).all() and (pdf["forecast"] >= 0).all()
    errors = pdf[["forecast", "baseline"]].sub(pdf["actual"], axis=0).abs().sum()
    assert errors["forecast"] < errors["baseline"]


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_segments_explain_most_variance(spark, request, tables):
    pdf = queries.customer_segments(spark, request.getfixturevalue(tables)).toPandas()
    features = np.log1p(pdf[["n_orders", "receita"]].clip(lower=0)).join(
        pdf["recency_days"]
    )
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(pdf["segment"]).transform("mean")
    assert set(pdf["segment"]) == set(range(5)) and pdf["recency_days"].min() == 0
    assert (residuals**2).sum().sum() <= 0.4 * (scaled**2).sum().sum()


def test_recommendations_exclude_past_purchases_and_beat_best_seller_hit_rate(
    spark, large_dir
):
    past = defaultdict(set)
    future = defaultdict(set)
    recs = defaultdict(set)
    for customer, product, is_past in fetch_sql_rows(
        """SELECT id_cliente, produto, ano < 2026 FROM kept
        WHERE id_cliente IS NOT NULL AND produto IS NOT NULL AND ano IS NOT NULL""",
        large_dir,
    ):
        (past if is_past else future)[customer].add(product)
    for row in queries.product_recommendations(spark, large_dir).toArrow().to_pylist():
        recs[row["id_cliente"]].add(row["produto"])
    buyer_counts = Counter(
        product for purchased in past.values() for product in purchased
    )
    assert {
        customer: len(products - past[customer]) for customer, products in recs.items()
    } == {
        customer: min(5, len(buyer_counts) - len(purchased))
        for customer, purchased in past.items()
        if len(purchased) < len(buyer_counts)
    }

    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: set(islice((p for p in best_sellers if p not in past[c]), 5)) for c in past
    }
    hits, baseline_hits = (
        sum(bool(r[c] & future[c]) for c in past) for r in (recs, baseline)
    )
    assert hits > 1.05 * baseline_hits


def test_recommends_all_unpurchased_products_in_small_catalog(spark):
    purchases = {"all": "abcd", "most": "abc", "one": "a"}
    rows = [
        {"id_cliente": customer, "produto": product, "data": "2025-01-01"}
        for customer, products in purchases.items()
        for product in products
    ]
    recs_df = recommend(
        parse_dates(flag_quantities(create_raw_df(spark, "raw_sales", rows)))
    )
    assert ordered(recs_df, "id_cliente", "produto") == [
        ("most", "d"),
        *(("one", p) for p in "bcd"),
    ]


def test_discovers_complaints_beyond_fixed_phrases_and_assigns_themes(spark):
    # This feedback is synthetic.
    texts = {
        "Atrasado": [
            "A entrega foi péssima!",
            "O frasco veio rachado, a entrega foi péssima.",
        ],
        "No prazo": ["A entrega foi rápida.", "O frasco é lindo"],
    }
    rows = [
        {"status_entrega": s, "feedback_cliente": text}
        for s in texts
        for text in texts[s]
    ] * 20
    complaints_df = discover_complaints(create_raw_df(spark, "raw_sales", rows))
    assert ordered(complaints_df, "theme", "statement", "is_complaint", "n_missed") == [
        ("entrega", "a entrega foi péssima", True, 40),
        ("entrega", "a entrega foi rápida", False, 0),
        ("frasco", "o frasco veio rachado", True, 20),
        ("frasco", "o frasco é lindo", False, 0),
    ]
    annotations = [(texts["Atrasado"][1], label) for label in (True, True, False)]
    annotations += [
        ("O frasco é lindo", True),
        ("O frasco é lindo", False),
        (None, True),
    ]
    annotations += [("A entrega foi péssima", False), ("Suporte não responde.", True)]
    labels = [
        {"feedback_cliente": text, "is_complaint": label} for text, label in annotations
    ]
    assert ordered(
        accuracy(complaints_df, create_raw_df(spark, "feedback_labels", labels))
    ) == [
        ("discovery", 3, 2, 0.5, 0.5),
        ("fixed_phrases", 3, 2, 1, 0.5),
    ]


def test_saved_model_scores_upcoming_instalments(spark, medium_dir, tmp_path):
    options = [
        "lateness",
        "--data",
        medium_dir,
        "--model",
        str(tmp_path),
        "--as-of",
        "2026-12-01",
    ]
    assert main(["model-train", *options]) == 0
    assert main(["model-score", *options, "--out", str(tmp_path)]) == 0
    scores = spark.read.parquet(f"{tmp_path}/lateness_scores").toPandas()
    assert scores["id_contrato"].is_unique and scores["due_date"].min() >= date(
        2026, 12, 1
    )

    outcomes = fetch_sql_rows(
        "SELECT id_contrato, due, min(data_pagamento::DATE > due) FROM valid_payments GROUP BY ALL",
        medium_dir,
    )
    labelled_pdf = scores.merge(
        pd.DataFrame(outcomes, columns=["id_contrato", "due_date", "late"])
    )
    assert roc_auc(labelled_pdf.astype({"late": bool}), "late") >= 0.68


def test_customer_shuffles_exclude_log_score_vectors(spark):
    rows = [
        {"id_cliente": c, "produto": p, "data": "2025-01-01"}
        for c, p in ("xa", "xb", "yc")
    ]
    plans = []
    with watching_writes(plans.append):
        recommend(parse_dates(flag_quantities(create_raw_df(spark, "raw_sales", rows))))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(id_cliente.*\n(.*)", "".join(plans)
    )
    assert shuffle_inputs and not any("logs#" in node for node in shuffle_inputs)
