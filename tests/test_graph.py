"""Supply graph against a pandas construction of the same nodes and edges."""

import pandas as pd
import pytest

from tidewater.functions import layout
from tidewater.operators import graph
from tidewater.sources.tables import Tables


def clean(s):
    return s.astype("float64").fillna(0).clip(0, 1).astype(int)


@pytest.fixture(scope="module", params=["sf_mid", "odd_root"])
def built(request, spark):
    root = request.getfixturevalue(request.param)
    t = Tables(spark, root)
    o = t.raw("fact_orders").toPandas()
    for c in ("is_revenue", "is_late", "is_otif"):
        o[c] = clean(o[c])
    lines = (o.merge(t.raw("dim_customer").toPandas()[["customer_key", "segment"]], on="customer_key")
             .merge(t.raw("dim_product").toPandas()[["product_key", "category_name"]], on="product_key")
             .merge(t.raw("dim_warehouse").toPandas()[["warehouse_key", "region_name"]], on="warehouse_key"))
    lines["late_rev"] = lines.net_sales.where((lines.is_revenue == 1) & (lines.is_late == 1))
    lines["seg"] = "seg:" + lines.segment.fillna("UNKNOWN")
    lines["wh"] = "wh:" + lines.warehouse_key.astype("int64").astype(str)
    lines["reg"] = "reg:" + lines.region_name
    lines["cat"] = "cat:" + lines.category_name
    lines["sup"] = "sup:" + lines.vendor_key.astype("int64").astype(str)
    got = graph.graph_build_job(spark, root).toPandas()
    return lines, got, root


def _check(got_rows, want):
    assert len(got_rows) == len(want)
    for key, (late, otif, orders) in want.items():
        g = got_rows[key]
        assert g["late_revenue"] == pytest.approx(late, abs=1e-6)
        assert g["orders"] == orders
        if otif is not None:
            assert g["otif_pct"] == pytest.approx(otif)


def test_nodes_match(built):
    lines, got, _ = built
    nodes = got[got.kind == "node"]
    for col, typ in (("seg", "Customer"), ("wh", "Warehouse"), ("reg", "Region"), ("cat", "Product"), ("sup", "Supplier")):
        g = lines.groupby(col).agg(late=("late_rev", "sum"), otif=("is_otif", "mean"), orders=("order_id", "nunique"))
        want = {k: (r.late, 100 * r.otif, r.orders) for k, r in g.iterrows()}
        rows = {r["id"]: r for _, r in nodes[nodes.type == typ].iterrows()}
        _check(rows, want)
    inv = nodes[nodes.type == "Inventory"]
    assert len(inv) == lines.wh.nunique() and inv.late_revenue.isna().all()


def test_edges_match(built):
    lines, got, _ = built
    e = got[got.kind == "edge"]
    for rel, a, b in (("ORDERS_FROM", "seg", "wh"), ("IN_REGION", "wh", "reg"), ("SOURCED_FROM", "cat", "sup"),
                      ("SUPPLIES_WAREHOUSE", "sup", "wh")):
        g = lines.groupby([a, b]).agg(late=("late_rev", "sum"), orders=("order_id", "nunique"))
        want = {k: (r.late, None, r.orders) for k, r in g.iterrows()}
        rows = {(r["source"], r["target"]): r for _, r in e[e.rel == rel].iterrows()}
        _check(rows, want)


def test_traversals(spark, built):
    lines, got, root = built
    e = got[got.kind == "edge"]
    nb = graph.graph_neighbors_job(spark, root).toPandas()
    assert len(nb) == 2 * len(e)
    rank = graph.supplier_rank_job(spark, root).toPandas()
    assert list(rank["rank"]) == list(range(1, len(rank) + 1)) and len(rank) <= 8
    lr = rank.late_revenue.fillna(0).tolist()
    assert lr == sorted(lr, reverse=True)
    sw = e[e.rel == "SUPPLIES_WAREHOUSE"]
    for _, r in rank.iterrows():
        mine = sw[sw.source == r.supplier_id].sort_values(["late_revenue", "target"], ascending=[False, True])
        assert list(r.warehouses) == mine.target.tolist()
    deps = graph.warehouse_dependencies_job(spark, root).toPandas()
    assert deps.warehouse_id.nunique() == (got.type == "Warehouse").sum()
    imp = graph.supplier_impact_job(spark, root).toPandas()
    of = e[e.rel == "ORDERS_FROM"]
    some = imp.iloc[0]
    whs = set(sw[sw.source == some.supplier_id].target)
    parts = of[(of.source == some.segment_id) & of.target.isin(whs)]
    assert some.late_revenue == pytest.approx(parts.late_revenue.sum()) and list(some.via) == sorted(parts.target)


def test_traversals_read_the_written_graph_until_a_table_changes(spark, sf_small, tmp_path):
    import os
    import shutil
    root = str(tmp_path / "tables")
    shutil.copytree(sf_small, root)
    first = set(graph.current_graph(spark, root).inputFiles())
    for job in (graph.graph_neighbors_job, graph.supplier_rank_job, graph.supplier_impact_job, graph.warehouse_dependencies_job):
        assert set(job(spark, root).inputFiles()) <= first
    os.utime(f"{root}/dim_product.parquet", (1, 1))
    assert not set(graph.current_graph(spark, root).inputFiles()) & first


def test_only_whole_lines_are_shuffled_by_order(spark, sf_small):
    """A line belongs to nine nodes and edges; these are combined where its order lies, also when no dimension is broadcast."""
    t, threshold = Tables(spark, sf_small), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        built = graph.graph_build(t.orders, t.customers, t.products, t.warehouses)
        plan = built._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_order = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "order_id" in line]
    assert len(by_order) == 1 and "hashpartitioning(order_id" in by_order[0]


def test_more_lines_take_more_tasks(spark, monkeypatch):
    """A task holds as many lines of a large table as of a small one."""
    monkeypatch.setattr(layout, "LINES_PER_TASK", 10)
    lines = spark.range(1000).withColumnRenamed("id", "order_id")
    assert layout.whole_orders(lines, lines).rdd.getNumPartitions() == 100
