"""The supply graph: segments, warehouses, regions, categories, suppliers and
inventory as nodes, with the edges between them carrying late revenue,
OTIF and order counts.

The graph is built in one pass: lines are brought together by order, each
emits one entity per node type and per edge type it belongs to, and entities
are combined per order within the task and then over all orders.  Traversals are at most two hops, so they are
plain joins of the (small) edge table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.joins import product_attrs, warehouse_names
from tidewater.functions.layout import whole_orders
from tidewater.operators.kpis import is_late_rev
from tidewater.session import job_dir
from tidewater.sources import store
from tidewater.sources.ingest import tables_state
from tidewater.sources.tables import Tables

GRAPH_COLUMNS = ("kind", "id", "type", "source", "target", "rel", "late_revenue", "otif_pct", "orders")


#: What a line belongs to: node types with their id, and edges with both ends.
NODES = {"Customer": "seg", "Warehouse": "wh", "Region": "reg", "Product": "cat", "Supplier": "sup"}
EDGES = {"ORDERS_FROM": ("seg", "wh"), "IN_REGION": ("wh", "reg"), "SOURCED_FROM": ("cat", "sup"), "SUPPLIES_WAREHOUSE": ("sup", "wh")}


def graph_build(orders: DataFrame, customers: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Nodes and edges of the supply graph with late revenue, OTIF % and orders."""
    lines = (orders.select("customer_key", "warehouse_key", "product_key", "vendor_key", "order_id", "is_otif",
                           F.when(is_late_rev(), F.col("net_sales")).alias("late_rev"))
             .join(customers.select("customer_key", "segment"), "customer_key")
             .join(product_attrs(products, "category_name"), "product_key")
             .join(warehouse_names(warehouses, "region_name").drop("warehouse_name"), "warehouse_key"))
    ids = lines.select(
        "order_id", "is_otif", "late_rev", F.concat(F.lit("seg:"), F.coalesce(F.col("segment"), F.lit("UNKNOWN"))).alias("seg"),
        F.concat(F.lit("wh:"), F.col("warehouse_key").cast("string")).alias("wh"),
        F.concat(F.lit("reg:"), F.col("region_name")).alias("reg"), F.concat(F.lit("cat:"), F.col("category_name")).alias("cat"),
        F.concat(F.lit("sup:"), F.col("vendor_key").cast("string")).alias("sup"))
    none = F.lit(None).cast("string")
    entities = F.array(*(F.struct(F.lit(name).alias("what"), F.col(a).alias("a"), (F.col(b) if b else none).alias("b"))
                         for name, (a, b) in ({name: (a, None) for name, a in NODES.items()} | EDGES).items()))
    per_order = whole_orders(ids, orders).select("order_id", "is_otif", "late_rev", F.inline(entities)).groupBy(
        "what", "a", "b", "order_id").agg(F.count("*").alias("n"), F.sum("is_otif").alias("otif_n"), F.sum("late_rev").alias("late_rev"))
    found = per_order.groupBy("what", "a", "b").agg(
        F.coalesce(F.sum("late_rev"), F.lit(0.0)).alias("late_revenue"),
        (F.sum("otif_n") * 100.0 / F.sum("n")).alias("otif_pct"), F.count("*").alias("orders"))

    def node(type_: Column, id_: Column, *measures: Column) -> Column:
        return _row(F.lit("node"), id_, type_, none, none, none, *measures)

    def edge(rel: Column, source: Column, target: Column) -> Column:
        return _row(F.lit("edge"), none, none, source, target, rel, F.col("late_revenue"), F.lit(None), F.col("orders"))

    what, a, inv = F.col("what"), F.col("a"), F.concat(F.lit("inv:"), F.substring("a", 4, 1 << 20))
    own = F.when(what.isin(*NODES), node(what, a, *(F.col(c) for c in GRAPH_COLUMNS[-3:]))).otherwise(edge(what, a, F.col("b")))
    # The stock of a warehouse has no lines of its own; the edge to it carries those of the warehouse.
    stock = F.array(node(F.lit("Inventory"), inv, *[F.lit(None)] * 3), edge(F.lit("HOLDS"), a, inv))
    return found.select(F.inline(F.when(what == "Warehouse", F.concat(F.array(own), stock)).otherwise(F.array(own))))


def _row(*values: Column) -> Column:
    types = ("string",) * 6 + ("double", "double", "long")
    return F.struct(*(v.cast(t).alias(name) for name, t, v in zip(GRAPH_COLUMNS, types, values, strict=True)))


def nodes(graph: DataFrame) -> DataFrame:
    return graph.filter(F.col("kind") == "node").select("id", "type", "late_revenue", "otif_pct", "orders")


def edges(graph: DataFrame) -> DataFrame:
    return graph.filter(F.col("kind") == "edge").select("source", "target", "rel", "late_revenue", "orders")


def graph_neighbors(graph: DataFrame) -> DataFrame:
    """Each node's outgoing and incoming edges with the node at the other end."""
    n = nodes(graph).select("id", "type")
    e = edges(graph)
    out = e.select(F.col("source").alias("node_id"), F.lit("out").alias("direction"), "rel",
                   F.col("target").alias("other_id"), "late_revenue", "orders")
    inc = e.select(F.col("target").alias("node_id"), F.lit("in").alias("direction"), "rel",
                   F.col("source").alias("other_id"), "late_revenue", "orders")
    both = out.unionByName(inc).join(n.select(F.col("id").alias("node_id")), "node_id")
    return both.join(n.select(F.col("id").alias("other_id"), F.col("type").alias("other_type")), "other_id", "left") \
        .select("node_id", "direction", "rel", "other_id", "other_type", "late_revenue", "orders")


def _supply(graph: DataFrame) -> DataFrame:
    return edges(graph).filter(F.col("rel") == "SUPPLIES_WAREHOUSE")


def supplier_rank(graph: DataFrame, limit: int = 8) -> DataFrame:
    """Suppliers by late revenue, each with its warehouses ordered by edge late revenue."""
    sup = nodes(graph).filter(F.col("type") == "Supplier")
    whs = (_supply(graph).groupBy(F.col("source").alias("id"))
           .agg(F.sort_array(F.collect_list(F.struct((-F.coalesce("late_revenue", F.lit(0.0))).alias("k"),
                                                     F.col("target").alias("t")))).alias("w"))
           .select("id", F.transform("w", lambda x: x["t"]).alias("warehouses")))
    order = F.coalesce("late_revenue", F.lit(0.0)).desc(), F.col("id").asc()
    ranked = sup.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(whs, "id", "left").select(
        "rank", F.col("id").alias("supplier_id"), "late_revenue", "otif_pct",
        F.coalesce("warehouses", F.array().cast("array<string>")).alias("warehouses"))


def supplier_impact(graph: DataFrame) -> DataFrame:
    """Per supplier, the segments ordering from warehouses it supplies, with the
    whole ORDERS_FROM edges' late revenue and orders."""
    sw = _supply(graph).select(F.col("source").alias("supplier_id"), F.col("target").alias("wh"))
    of = edges(graph).filter(F.col("rel") == "ORDERS_FROM").select(
        F.col("source").alias("segment_id"), F.col("target").alias("wh"), "late_revenue", "orders")
    g = sw.join(of, "wh").groupBy("supplier_id", "segment_id").agg(
        F.sum("late_revenue").alias("late_revenue"), F.sum("orders").cast("long").alias("orders"),
        F.sort_array(F.collect_list("wh")).alias("via"))
    order = Window.partitionBy("supplier_id").orderBy(F.col("late_revenue").desc(), F.col("segment_id").asc())
    return g.withColumn("rank", F.row_number().over(order).cast("int"))


def warehouse_dependencies(graph: DataFrame) -> DataFrame:
    """Each warehouse's suppliers by supply-edge late revenue; warehouses without suppliers kept."""
    wh = nodes(graph).filter(F.col("type") == "Warehouse").select(F.col("id").alias("warehouse_id"))
    sw = _supply(graph).select(F.col("target").alias("warehouse_id"), F.col("source").alias("supplier_id"),
                               "late_revenue", "orders")
    j = wh.join(sw, "warehouse_id", "left")
    order = Window.partitionBy("warehouse_id").orderBy(F.col("late_revenue").desc(), F.col("supplier_id").asc())
    return j.withColumn("rank", F.when(F.col("supplier_id").isNotNull(), F.row_number().over(order)).cast("int"))


# ---------------------------------------------------------------- jobs


def _build(spark: SparkSession, root: str, base: str, state: str) -> str:
    """Write the graph with its node and edge tables, and record it; returns the folder."""
    t, out = Tables(spark, root), job_dir(spark, "graph", fresh=True)
    graph_build(t.orders, t.customers, t.products, t.warehouses).write.mode("errorifexists").parquet(f"{out}/graph")
    written = spark.read.parquet(f"{out}/graph")
    nodes(written).write.mode("errorifexists").parquet(f"{out}/nodes")
    edges(written).write.mode("errorifexists").parquet(f"{out}/edges")
    store.record(spark, base, "graph", f"{out}/graph", tables=state)
    return f"{out}/graph"


def _place(spark: SparkSession, root: str) -> tuple[str, str]:
    """Where graphs of the tables under ``root`` are recorded, and the state of those tables."""
    return (job_dir(spark, f"graphs/{uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip('/')).hex}"),
            tables_state(spark, root, ("fact_orders", "dim_customer", "dim_product", "dim_warehouse")))


def current_graph(spark: SparkSession, root: str) -> DataFrame:
    """The written graph of the tables as they are now; it is built only when they have changed since the last one."""
    base, state = _place(spark, root)
    entry = store.latest_entry(spark, base, "graph")
    return spark.read.parquet(entry["path"] if entry and entry["tables"] == state else _build(spark, root, base, state))


def graph_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the graph, write its node and edge tables, and return both."""
    return spark.read.parquet(_build(spark, root, *_place(spark, root)))


def graph_neighbors_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_neighbors(current_graph(spark, root))


def supplier_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_rank(current_graph(spark, root))


def supplier_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_impact(current_graph(spark, root))


def warehouse_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_dependencies(current_graph(spark, root))
