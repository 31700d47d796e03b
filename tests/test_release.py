import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tidewater.operators.restatements import REVENUE_RESTATEMENTS_SQL, revenue_restatements_job
from tidewater.plans.release import PersonalDataLeft, addresses_left, person_token, redact, redacted_release
from tidewater.sources import store
from tidewater.sources.tables import Tables
from tidewater.streaming import alerts


@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_restatements_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(revenue_restatements_job(spark, root), duck(root, REVENUE_RESTATEMENTS_SQL), key=["order_month", "known_at"])


def test_the_last_month_end_equals_the_current_lines(spark, odd_root):
    found = revenue_restatements_job(spark, odd_root)
    last = {r.order_month: r for r in found.where(F.col("known_at") == found.agg(F.max("known_at")).first()[0]).collect()}
    current = alerts.latest_per_line(Tables(spark, odd_root).orders).where("order_date_key is not null")
    current = current.groupBy((F.col("order_date_key") / 100).cast("int").alias("m")).agg(
        F.sum(F.when(F.col("is_revenue") == 1, F.col("net_sales"))).alias("revenue"), F.count_distinct("order_id").alias("orders")).collect()
    assert len(current) == len(last)
    for r in current:
        row = last[f"{r.m // 100}-{r.m % 100:02d}"]
        assert row.orders == r.orders and row.revenue == pytest.approx(r.revenue or 0)


def test_tokens_are_keyed_hashes_of_the_address(spark):
    rows = spark.createDataFrame([("A.B@mail.example",), (" a.b@Mail.example\n",), ("other@mail.example",)], "email string")
    for secret in (b"k", b"long" * 40):
        a, b, c = (r[0] for r in rows.select(person_token(F.col("email"), secret)).collect())
        assert a == b != c and a == hmac.new(secret, b"a.b@mail.example", hashlib.sha256).hexdigest()


def test_texts_lose_addresses_and_numbers(spark):
    # Made-up contact details.
    rows = [("Call +1 415-555-0134 or write to Jo.X@mail.example.\r\n", "Call +[phone] or write to [email].\r\n"),
            ("id 123-45-6789,  12 units", "id [ssn],  12 units"), (None, None), ("", "")]
    found = spark.createDataFrame(rows, "text string, expected string").select(redact(F.col("text")), "expected").collect()
    assert all(a == b for a, b in found), found


def test_nothing_is_published_while_an_address_is_left(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    out = str(tmp_path / "released")
    customers = redacted_release(t, out, b"secret")
    assert customers.count() == t.customers.count() and "email" not in customers.columns
    assert store.read_current(spark, out, "fact_returns").count() == t.returns.count()
    # A made-up customer whose address has no dot behind the @, so the patterns do not know it.
    planted = t.customers.limit(1).withColumn("email", F.lit("Zoë@intranet"))
    docs = t.raw("policy_docs").withColumn("body", F.concat("body", F.lit(" ask ZOË@INTRANET, not x@y")))
    bad = Tables(spark, sf_small, {"dim_customer": t.customers.union(planted), "policy_docs": docs})
    again = str(tmp_path / "again")
    with pytest.raises(PersonalDataLeft, match="policy_docs: body"):
        redacted_release(bad, again, b"secret")
    assert not os.path.exists(again)
    assert {r.email for r in addresses_left(planted, docs).collect()} == {"zoë@intranet"}
    assert addresses_left(planted, t.raw("policy_docs")).count() == 0
