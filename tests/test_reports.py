import numpy as np
import pandas as pd
import pytest

from oracle import assert_same, duck
from tidewater.operators import reconciliation, score_drift, vendors
from tidewater.plans import build


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_reconciliation_and_vendor_months_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    found = reconciliation.order_reconciliation_job(spark, root)
    assert_same(found, duck(root, reconciliation.ORDER_RECONCILIATION_SQL), key=["order_id", "check"])
    months = vendors.vendor_monthly_performance_job(spark, root)
    assert_same(months, duck(root, vendors.VENDOR_MONTHLY_PERFORMANCE_SQL), key=["vendor_key", "month_end"])


@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_score_drift_matches_a_plain_computation(spark, request, which):
    root = request.getfixturevalue(which)
    runs, scores = (pd.read_parquet(f"{root}/{name}.parquet") for name in ("model_runs", "model_scores"))
    found = {r.model: r for r in score_drift.model_scores_drift_job(spark, root).collect()}
    assert set(found) == set(runs.model)
    scores = scores.sort_values("scored_at").drop_duplicates(["run_key", "score_key"], keep="last")
    scores = scores[np.isfinite(scores.score.astype(float))]
    for model, row in found.items():
        done = runs[(runs.model == model) & (runs.status == "finished")].drop_duplicates("run_key")
        last = list(done.sort_values(["trained_at", "run_key"]).run_key)[-2:]
        assert [k for k in (row.previous_run, row.current_run) if k is not None] == last
        if len(last) < 2:
            continue
        old, new = (scores[scores.run_key == k].score.to_numpy(float) for k in last)
        assert (row.n_previous, row.n_current) == (len(old), len(new))
        if min(len(old), len(new)) < 20:
            assert row.psi is None and not row.flag
            continue
        cuts = np.unique(np.quantile(old, np.arange(11) / 10))
        e, a = (np.maximum(np.histogram(x, cuts)[0] / np.histogram(x, cuts)[0].sum(), 1e-6) for x in (old, new))
        assert row.psi == pytest.approx(((a - e) * np.log(a / e)).sum(), abs=1e-9)
        assert row.outside_share == pytest.approx(((new < old.min()) | (new > old.max())).mean())
        assert row.mean_change == pytest.approx(new.mean() - old.mean())


def test_a_second_build_writes_no_table_again(spark, sf_small, tmp_path):
    folders = [str(tmp_path / name) for name in ("cleaned", "warehouse", "landing")]
    first = build.warehouse_build(spark, sf_small, str(tmp_path / "one"), *folders, tables=("fact_orders", "dim_vendor"))
    files = sorted((tmp_path / "cleaned").rglob("*.parquet"))
    again = build.warehouse_build(spark, sf_small, str(tmp_path / "two"), *folders, tables=("fact_orders", "dim_vendor"))
    assert files and files == sorted((tmp_path / "cleaned").rglob("*.parquet"))
    assert sorted(first.collect()) == sorted(again.collect())
    assert not first.first().published and not (tmp_path / "warehouse").exists()
