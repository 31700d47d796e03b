import pytest

from tidewater.operators import kpis
from oracle import assert_same, duck

CASES = [
    (kpis.exec_kpis_job, kpis.EXEC_KPIS_SQL, None),
    (kpis.finance_growth_job, kpis.FINANCE_GROWTH_SQL, ["year"]),
    (kpis.finance_snapshot_job, kpis.FINANCE_SNAPSHOT_SQL, None),
    (kpis.late_revenue_share_job, kpis.LATE_REVENUE_SHARE_SQL, None),
    (kpis.otif_order_job, kpis.OTIF_ORDER_SQL, None),
    (kpis.fill_rate_job, kpis.FILL_RATE_SQL, None),
    (kpis.logistics_job, kpis.LOGISTICS_SQL, None),
    (kpis.warehouse_scorecard_job, kpis.WAREHOUSE_SCORECARD_SQL, ["warehouse_key"]),
    (kpis.transport_mode_mix_job, kpis.TRANSPORT_MODE_MIX_SQL, ["transport_mode_key"]),
    (kpis.late_by_warehouse_job, kpis.LATE_BY_WAREHOUSE_SQL, ["rank"]),
    (kpis.late_by_carrier_job, kpis.LATE_BY_CARRIER_SQL, ["rank"]),
    (kpis.category_revenue_job, kpis.CATEGORY_REVENUE_SQL, ["rank"]),
    (kpis.otif_by_category_job, kpis.OTIF_BY_CATEGORY_SQL, ["category_name"]),
    (kpis.abc_service_job, kpis.ABC_SERVICE_SQL, ["abc_class"]),
    (kpis.customer_ltv_job, kpis.CUSTOMER_LTV_SQL, ["customer_key"]),
    (kpis.customer_kpis_job, kpis.CUSTOMER_KPIS_SQL, None),
    (kpis.customer_segments_job, kpis.CUSTOMER_SEGMENTS_SQL, ["segment"]),
    (kpis.demand_weekly_job, kpis.DEMAND_WEEKLY_SQL, None),
    (kpis.inventory_kpis_job, kpis.INVENTORY_KPIS_SQL, None),
    (kpis.inventory_latest_job, kpis.INVENTORY_LATEST_SQL, None),
    (kpis.stockout_risk_job, kpis.STOCKOUT_RISK_SQL, ["rank"]),
    (kpis.procurement_kpis_job, kpis.PROCUREMENT_KPIS_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql), key)
