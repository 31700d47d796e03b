import pytest

from oracle import assert_same, duck
from tidewater.operators import replenishment, service_reviews as reviews


@pytest.mark.parametrize("which", ["sf_mid", "odd_root"])
@pytest.mark.parametrize("job, sql, key", [
    (reviews.refund_review_job, reviews.REFUND_REVIEW_SQL, ["return_line_key", "reason"]),
    (reviews.otif_miss_causes_job, reviews.OTIF_MISS_CAUSES_SQL, ["order_id"]),
    (reviews.policy_breaches_job, reviews.POLICY_BREACHES_SQL, ["rule", "subject", "period_start"]),
    (replenishment.replenishment_plan_job, replenishment.REPLENISHMENT_PLAN_SQL, ["product_key", "warehouse_key"])])
def test_matches_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    expected = duck(root, sql)
    found = job(spark, root)
    assert_same(found, expected, key=key)
    assert found.count() == found.select(*key).distinct().count()


def test_refunds_are_held_back_once_too_much_is_returned(spark):
    # Made-up order: two lamps for 20, of which three come back one by one.
    orders = spark.createDataFrame([(1, 7, 5, 2, 20.0, 0, 1)], "order_line_key long, order_id long, product_key long, "
                                   "quantity int, net_sales double, is_fraud int, ingested_at int")
    returns = spark.createDataFrame(
        [(1, 20240101, " ord-7 ", 5, 1, 10.0), (2, 20240102, "7", 5, 1, 10.0), (3, 20240103, "ORD-7", 5, 1, 1.0),
         (4, 20240101, "7", 6, 1, None), (5, 20240101, "8", 5, 1, 1.0), (6, 20240101, "7x", 5, 1, 1.0), (7, 20240101, None, 5, 1, 1.0)],
        "return_line_key long, return_date_key int, order_id string, product_key long, quantity int, return_value double")
    found = sorted((r.return_line_key, r.reason) for r in reviews.refund_review(returns, orders).collect())
    assert found == [(3, "too_many"), (3, "too_much"), (4, "not_bought"), (5, "unknown_order"), (6, "unknown_order"),
                     (7, "unknown_order")]
