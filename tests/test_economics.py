import pytest

from tidewater.operators import economics as e
from oracle import assert_same, duck

CASES = [
    (e.value_at_stake_job, e.VALUE_AT_STAKE_SQL, None),
    (e.revenue_yoy_pair_job, e.REVENUE_YOY_PAIR_SQL, None),
    (e.warehouse_exceptions_job, e.WAREHOUSE_EXCEPTIONS_SQL, ["rank"]),
    (e.carrier_exceptions_job, e.CARRIER_EXCEPTIONS_SQL, ["rank"]),
    (e.action_queue_job, e.ACTION_QUEUE_SQL, ["kind", "position"]),
    (e.order_rollup_job, e.ORDER_ROLLUP_SQL, ["order_id"]),
    (e.exposure_split_job, e.EXPOSURE_SPLIT_SQL, ["warehouse_name"]),
    (e.close_late_gap_job, e.CLOSE_LATE_GAP_SQL, ["scope"]),
    (e.cut_expedite_job, e.CUT_EXPEDITE_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql), key)


def test_exposure_split_identity(spark, sf_mid):
    rows = e.exposure_split_job(spark, sf_mid).collect()
    assert rows
    for r in rows:
        assert r.volume + r.excess == pytest.approx(r.pool, abs=1e-6)
    assert sum(r.focus for r in rows) == 1


def test_scenario_grid_is_linear_and_complete(spark, sf_mid):
    grid = e.scenario_grid_job(spark, sf_mid).toPandas()
    n_wh = grid.warehouse_name.nunique()
    assert len(grid) == n_wh * len(e.DEFAULT_SHOCKS) * len(e.SCENARIO_KPIS)
    otif = grid[grid.kpi == "otif_pct"]
    assert (otif.projected <= 92.0 + 1e-9).all() and (otif.projected >= 0).all()
    price = grid[(grid.shock == "price") & (grid.kpi == "revenue")]
    factor = (1 + 0.05) * (1 - 0.55 * 0.05)
    assert ((price.projected - price.baseline * factor).abs() < 1e-6).all()
    untouched = grid[(grid.shock == "price") & (grid.kpi == "coverage")]
    assert ((untouched.delta.fillna(0)).abs() < 1e-12).all()


def test_scenario_rejects_unknown_shock(spark):
    base = spark.createDataFrame([("w", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
                                 "warehouse_name string, revenue double, profit double, late_revenue double, "
                                 "margin_pct double, otif_pct double, stockout_pct double, coverage double, "
                                 "on_hand_value double")
    with pytest.raises(ValueError):
        e.scenario_grid(base, shocks=[("meteor", 1.0)])


def test_ledger_state_against_brute_force(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    # Made-up decision events: user 1 has a repeated row and an invalid request.
    rows = [
        (1, t0, 7, "b", 1.0, "{}"), (2, t0 + dt.timedelta(hours=1), 7, "d", 1.0, "{}"),
        (2, t0 + dt.timedelta(hours=1), 7, "d", 1.0, "{}"), (3, t0 + dt.timedelta(hours=2), 7, "e", 1.0, "{}"),
        (4, t0 + dt.timedelta(hours=3), 7, "c", 1.0, "{}"), (5, t0, 8, "e", 1.0, "{}"),
        (6, t0, None, "a", 1.0, "{}"), (7, t0 + dt.timedelta(hours=5), 8, "a", 2.0, None),
    ]
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, "
                                     "value double, props string")
    out = {r.item: r for r in e.ledger_state(e.ledger_events(ev)).collect()}
    # types a..e map to proposed, accepted, rejected, done, archived
    assert out[7].status == "rejected"
    assert [h.status for h in out[7].history] == ["proposed", "done", "rejected"]
    assert out[7].errors == 1
    assert out[8].status == "proposed" and [h.status for h in out[8].history] == ["proposed", "proposed"]
    assert out[8].errors == 0
