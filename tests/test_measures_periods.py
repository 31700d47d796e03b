import pytest

from tidewater.operators import measures, periods
from oracle import assert_same, duck

MEASURES = ["sales_measures", "order_value_measures", "returns_measures", "cost_to_serve", "closing_inventory",
            "inventory_flow", "inventory_turns", "working_capital", "stock_health", "service_rates",
            "lead_time_stats", "order_status_rates", "demand_volatility", "vendor_scorecard",
            "vendor_concentration", "procurement_measures", "freight_efficiency", "mode_performance",
            "sustainability", "health_score", "yoy_and_target"]
PERIODS = ["period_over_period", "year_to_date", "rolling_periods", "variance_view", "metric_basis",
           "metric_by_dimension", "row_scope"]
CASES = [(measures, n) for n in MEASURES] + [(periods, n) for n in PERIODS]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, module, name):
    root = request.getfixturevalue(which)
    job = getattr(module, name + "_job")
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(job(spark, root), duck(root, sql))


def test_rolling_orders_are_not_sums_of_daily_counts(spark):
    import datetime as dt
    # Made-up order lines: order 1 on two days ten days apart, order 2 once.
    rows = [(1, 20240101, 1, 1.0), (1, 20240111, 1, 1.0), (2, 20240105, 1, 2.0)]
    df = spark.createDataFrame(rows, "order_id long, order_date_key int, is_revenue int, net_sales double")
    out = {r.day: r.rolling_13w_orders for r in periods.rolling_periods(df).collect()}
    assert out[dt.date(2024, 1, 1)] == 1
    assert out[dt.date(2024, 1, 11)] == 2
    assert len(out) == 11


def test_a_capped_term_without_a_value_stays_null(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.measures import _capped
    rows = spark.createDataFrame([(None,), (0.5,), (3.0,)], "x double").select(_capped(F.col("x"), 1.0)).collect()
    assert [r[0] for r in rows] == [None, 0.5, 1.0]


def test_a_carrier_without_freight_cost_has_no_route_score(spark):
    from tidewater.operators.measures import freight_efficiency
    shipments = spark.createDataFrame([(1, 7, 0.0, 1, 5.0, 1, 0), (2, 8, 16.0, 1, 5.0, 1, 0)],
                                      "order_id long, carrier_key long, freight_cost double, unit_count int, "
                                      "distance_km_proxy double, is_otif int, days_delay int")
    score = {r.carrier_key: r[-1] for r in freight_efficiency(shipments).collect()}
    assert score[7] is None and abs(score[8] - 100 * (0.6 + 0.25 + 0.15 * 0.5)) < 1e-9
