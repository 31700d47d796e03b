import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tidewater.operators import churn_window, late_drivers
from tidewater.operators.economics import order_rollup
from tidewater.plans import quarantine
from tidewater.sources import store
from tidewater.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_published_rows_keep_every_contract(spark, request, which, tmp_path):
    t = Tables(spark, request.getfixturevalue(which))
    found = quarantine.row_quarantine(t, str(tmp_path))
    assert found.count() == found.select("table", "row_key", "reason").distinct().count() > 0
    report = spark.read.parquet(f"{tmp_path}/contract_report")
    assert report.where("not passed").collect() == []
    published = {}
    for table in quarantine.TABLES:
        published[table] = store.read_current(spark, f"{tmp_path}/published", table)
        aside = store.read_current(spark, f"{tmp_path}/set_aside", table)
        assert published[table].count() + aside.count() == t.raw(table).count()
        assert published[table].columns == t.raw(table).columns
    again = quarantine.row_quarantine(Tables(spark, t.root, published), str(tmp_path / "again"))
    assert again.count() == 0


def test_children_of_rows_set_aside_go_too(spark):
    vendors = spark.createDataFrame([(1,)], "vendor_key long")
    products = spark.createDataFrame([(1, 1), (2, 9), (3, None), (3, None), (None, 1)], "product_key long, vendor_key long")
    rows = quarantine.with_reasons(products, "dim_product", {"dim_vendor": vendors}).collect()
    assert sorted((r.product_key or 0, *r.reasons) for r in rows) == [
        (0, "no_key"), (1,), (2, "fk:vendor_key"), (3,), (3, "repeated")]
    lines = spark.createDataFrame([(1, 5, 2, 1), (1, 6, 1, 2)], "line long, amount int, product_key long, ingested_at int")
    kept = quarantine.with_reasons(lines, "fact", {"dim_product": products.where("product_key = 1")}).where(F.size("reasons") == 0)
    assert [r.amount for r in kept.collect()] == [6]


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_churn_window_features_match_sql_and_predict(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    window = churn_window.churn_window(t.orders, t.customers)
    assert_same(window, duck(root, churn_window.CHURN_WINDOW_SQL), key=["customer_key"])
    scores = churn_window.churn_next_window(window, str(tmp_path / "run"))
    held = scores.where("holdout").toPandas()
    assert scores.count() == window.count() and 0.1 < len(held) / scores.count() < 0.4
    if len(held) >= 200:
        def auc(score):
            ranks, left = pd.Series(score).rank(), held.churned.to_numpy() == 1
            return (ranks[left].sum() - left.sum() * (left.sum() + 1) / 2) / (left.sum() * (~left).sum())
        assert auc(held.probability) > auc(-held.frequency) - 0.05
        assert spark.read.parquet(f"{tmp_path}/run/measures").first().auc == pytest.approx(auc(held.probability), abs=1e-3)


def test_nothing_is_fitted_when_nobody_left(spark, tmp_path):
    rows = [(k, 1, 1.0, 1, 1, 1.0, 0.0, 0) for k in range(8)]
    window = spark.createDataFrame(rows, "customer_key long, frequency long, monetary double, recency_days int, tenure_days int, "
                                         "otif_mean double, late_mean double, churned int")
    assert {r.probability for r in churn_window.churn_next_window(window, str(tmp_path / "run")).collect()} == {None}


def test_churn_is_scored_after_counts_were_observed(spark, tmp_path):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).count()
    window = spark.range(40).selectExpr(
        "id AS customer_key", "id AS frequency", "double(id) AS monetary", "int(id) AS recency_days", "int(id) AS tenure_days",
        "1D AS otif_mean", "0D AS late_mean", "int(id % 2) AS churned")
    assert churn_window.churn_next_window(window, str(tmp_path / "run")).where("probability BETWEEN 0 AND 1").count() == 40


def test_adjusted_rates_equal_newton_steps(spark, sf_small):
    t = Tables(spark, sf_small)
    groups = late_drivers.shipment_factors(t.raw("fact_shipments"), order_rollup(t.orders, t.warehouses, t.products), t.customers)
    found = {(r.factor, r.level): r for r in late_drivers.late_order_drivers(groups).collect()}
    rows = groups.toPandas()
    x = pd.get_dummies(rows[list(late_drivers.FACTORS)], prefix_sep="=").astype(float)
    design = np.column_stack([np.ones(len(x)), x])
    n, late, beta = rows.n.to_numpy(float), rows.late.to_numpy(float), np.zeros(design.shape[1])
    ridge = np.diag([0.0] + [late_drivers.PENALTY] * x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (n * p - late) / n.sum() + ridge @ beta
        beta -= np.linalg.solve((design.T * (n * p * (1 - p))) @ design / n.sum() + ridge, slope)
    assert set(found) == {tuple(name.split("=", 1)) for name in x.columns}
    for name in x.columns:
        factor, level = name.split("=", 1)
        moved = x.copy()
        moved[[c for c in x.columns if c.startswith(f"{factor}=")]] = 0.0
        moved[name] = 1.0
        rate = (n / (1 + np.exp(-np.column_stack([np.ones(len(x)), moved]) @ beta))).sum() / n.sum()
        row, own = found[factor, level], x[name] == 1
        assert row.adjusted_rate == pytest.approx(rate, abs=1e-6)
        assert (row.shipments, row.late_rate) == (n[own].sum(), pytest.approx(late[own].sum() / n[own].sum()))


def test_rates_stay_as_they_are_when_all_are_late(spark):
    groups = spark.createDataFrame([("1", "1", "1", "01", "a", "b", 3, 3)], ", ".join(f"{f} string" for f in late_drivers.FACTORS)
                                   + ", n long, late long")
    rows = late_drivers.late_order_drivers(groups).collect()
    assert len(rows) == 6 and all(r.adjusted_rate == r.late_rate == 1 for r in rows)
