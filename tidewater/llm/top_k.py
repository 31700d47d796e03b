"""Exact top-k search with block-at-a-time pruning.

Candidates lie in blocks, each a range of ids with a forward index: the vectors themselves.  For a
query, the greatest (for negative weights the least) value of each term within a block gives a
bound on every score in it.  A query scores its blocks from the highest bound down, and leaves out
those that can't reach its k-th best score any more.  Nothing is approximate.

Spark pairs each batch of queries with each segment of blocks.  In a first pass every segment only
scores a query's best block.  The k-th best score of all segments together is what the blocks have
to reach in the second pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import ready_workers
from tidewater.session import work_dir

#: Vectors in a block, in a segment of blocks, and in a batch of queries.
BLOCK, SEGMENT, QUERIES = 128, 32_768, 1_024
#: Components must be smaller, so that scores of up to 512 dimensions fit 64 bits.
LARGEST = 2 ** 27

_PACKED = "ids binary, vectors binary, width int, floors binary, floor_ids binary"
_FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector or a component is null, not finite or too large."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when(usable, scaled.cast("array<int>"))


def _pack(size: int):
    """Rows of ``vec_id, vector, floor, floor_id``, sorted by id, as rows of up to ``size`` vectors; of equal ids the first."""
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        ids, vectors, floors, floor_ids = zip(*rows)
        width = max(map(len, vectors))
        if any(len(v) < width for v in vectors):
            vectors = [np.pad(v, (0, width - len(v))) for v in vectors]
        cells = [np.array(ids, np.int64), np.array(vectors, np.int32),
                 np.array([-np.inf if f is None else f for f in floors], np.float64),
                 np.array([0 if f is None else f for f in floor_ids], np.int64)]
        ids, vectors, floors, floor_ids = (pa.array([c.tobytes()], pa.binary()) for c in cells)
        return pa.RecordBatch.from_arrays([ids, vectors, pa.array([width], pa.int32()), floors, floor_ids],
                                          ["ids", "vectors", "width", "floors", "floor_ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            ids, vectors, floors, floor_ids = batch.columns
            for row in zip(ids.to_pylist(), (v.values.to_numpy() for v in vectors), floors.to_pylist(), floor_ids.to_pylist()):
                if row[0] != last:
                    held.append(row)
                    last = row[0]
                if len(held) == size:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)
    return pack


def _by_id(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.sortWithinPartitions("vec_id", "vector").mapInArrow(_pack(size), _PACKED)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` best of their query; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
    return order[rank < k]


def search(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, floor_ids: np.ndarray, vectors: np.ndarray,
           ids: np.ndarray, k: int, first_only: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Each query's ``k`` best candidates of a segment: rows of the queries, ids, scores, and the number of scores.

    Candidates that come after ``floors`` and ``floor_ids``, a known k-th best, may be missing.  With
    ``first_only`` only the block with the highest bound is scored.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    most = width * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64  # exact, and as fast as it gets
    queries, vectors, floors, floor_ids = queries.astype(kind), vectors.astype(kind), floors.copy(), floor_ids.copy()
    starts = np.arange(0, len(ids), BLOCK)
    bounds = (np.maximum(queries, 0) @ np.maximum.reduceat(vectors, starts).T
              + np.minimum(queries, 0) @ np.minimum.reduceat(vectors, starts).T)
    order = np.argsort(-bounds, axis=1, kind="stable")
    found, scored = (np.zeros(0, np.int64),) * 3, 0
    at, size = 0, 1
    while at < len(starts):
        blocks = order[:, at:at + size]
        bound = np.take_along_axis(bounds, blocks, 1)
        alive = (bound > floors[:, None]) | ((bound == floors[:, None]) & (ids[starts][blocks] <= floor_ids[:, None]))
        if not alive.any():
            break
        new = [found]
        for block in np.unique(blocks[alive]).tolist():
            who = np.flatnonzero(((blocks == block) & alive).any(axis=1))
            part = slice(starts[block], starts[block] + BLOCK)
            scores = queries[who] @ vectors[part].T
            scored += scores.size
            row, column = np.nonzero((scores >= floors[who][:, None]) & (ids[part] != query_ids[who][:, None]))
            new.append((who[row], ids[part][column], scores[row, column].astype(np.int64)))
        found = tuple(map(np.concatenate, zip(*new)))
        found = tuple(column[_best(*found, k)] for column in found)
        ends = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        last = np.searchsorted(found[0], ends, "right") - 1
        floors[ends], floor_ids[ends] = found[2][last], found[1][last]
        if first_only:
            break
        at, size = at + size, 2 * size
    return (*found, scored)


def _search_pairs(k: int, first_only: bool):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cells = {name: batch.column(name)[row] for name in batch.schema.names if name != "part"}
                read = {name: cell.as_py() if "width" in name else np.frombuffer(cell.as_buffer(), {
                    "vectors": np.int32, "of_vectors": np.int32, "floors": np.float64}.get(name, np.int64))
                    for name, cell in cells.items()}
                query, ids, scores, _ = search(
                    read["vectors"].reshape(-1, read["width"]), read["ids"], read["floors"], read["floor_ids"],
                    read["of_vectors"].reshape(-1, read["of_width"]), read["of_ids"], k, first_only)
                yield pa.RecordBatch.from_arrays([pa.array(read["ids"][query]), pa.array(ids), pa.array(scores)],
                                                 ["query_id", "vec_id", "score"])
    return pairs


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_matches(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` candidates of the greatest inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers (see ``whole_numbers``).  A query
    is no candidate of its own, by id; ties go to the smaller id.  Rows without an id or a vector take no
    part, of rows with one id the smallest vector counts, and components that a vector lacks are 0.
    """
    ready_workers(spark)
    work_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    queries, candidates = (t.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long"), "vector", F.lit(None).cast("double").alias("floor"),
        F.lit(None).cast("long").alias("floor_id")) for t in (queries, candidates))
    segments = _by_id(candidates.repartitionByRange(n, "vec_id"), SEGMENT).select(
        F.spark_partition_id().alias("part"), F.col("ids").alias("of_ids"), F.col("vectors").alias("of_vectors"),
        F.col("width").alias("of_width")).checkpoint()
    last = segments.agg(F.max("part")).first()[0] or 0
    parts = segments.repartition(n, "part")

    def matches(queries: DataFrame, first_only: bool) -> DataFrame:
        batches = _by_id(queries.repartition("vec_id") if first_only else queries, QUERIES)
        sent = batches.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last)))).repartition(n, "part")
        return _top(sent.join(parts.hint("shuffle_hash"), "part").mapInArrow(_search_pairs(k, first_only), _FOUND), k)

    floors = matches(queries, True).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"), F.col("vec_id").alias("floor_id"))
    raised = queries.drop("floor", "floor_id").join(floors, "vec_id", "left")
    return matches(raised, False).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The closest vectors to every fiftieth one, by the inner product of components in steps of 1/256."""
    vectors = spark.read.parquet(os.path.join(root, "embeddings.parquet")).select(
        "vec_id", whole_numbers(F.col("embedding"), 256.0).alias("vector"))
    return top_matches(spark, vectors.where("vec_id % 50 = 0"), vectors, k)
