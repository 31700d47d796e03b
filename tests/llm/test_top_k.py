import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.top_k import BLOCK, search, top_matches, whole_numbers


def brute(queries, candidates, k):
    found = set()
    for q, a in queries.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), c) for c, b in candidates.items() if c != q)
        found |= {(q, rank, c, -s) for rank, (s, c) in enumerate(scores[:k], 1)}
    return found


def test_equals_brute_force_with_ties_and_unusable_vectors(spark):
    chance = random.Random(2)
    vectors = {i: [chance.uniform(-1, 1) for _ in range(6)] for i in range(900)}
    vectors |= {i: [0.5, -0.5, 0.25, 0.0, 0.125, 1.0] for i in range(900, 1300)}  # one very common vector
    vectors |= {1300: [0.5], 1301: [], 1302: [-0.001] * 6}
    rows = list(vectors.items()) + [(1400, None), (1401, [None] + [1.0] * 5), (1402, [math.nan] * 6), (1403, [math.inf] * 6),
                                    (None, [1.0] * 6), (900, vectors[900]), (1404, [1e30] * 6)]
    chance.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("part", F.lit("x"))
    table = table.select("*", whole_numbers(F.col("embedding"), 256.0).alias("vector"))
    found = top_matches(spark, table.where("vec_id % 50 = 0"), table, 5).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    expected = brute({i: v for i, v in whole.items() if i % 50 == 0}, whole, 5)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_fewer_candidates_than_asked_for_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<int>")
    assert {tuple(r) for r in top_matches(spark, table, table, 5).collect()} == {(1, 1, 2, 11), (2, 1, 1, 11)}
    assert top_matches(spark, table.limit(0), table, 5).count() == top_matches(spark, table, table.limit(0), 5).count() == 0


def test_blocks_that_cannot_reach_the_best_are_not_scored():
    chance = np.random.default_rng(0)
    centres = chance.integers(-200, 200, (40, 16))
    vectors = np.repeat(centres, BLOCK, axis=0) + chance.integers(-5, 5, (40 * BLOCK, 16))
    ids, picked = np.arange(len(vectors)), np.arange(0, len(vectors), 97)
    none = np.full(len(picked), -np.inf), np.zeros(len(picked), np.int64)
    query, found, scores, scored = search(vectors[picked], ids[picked], *none, vectors, ids, 5)
    assert scored < 0.2 * len(picked) * len(vectors)
    rows = {i: v.tolist() for i, v in enumerate(vectors)}
    some = {int(i): rows[i] for i in picked[:10]}
    got = {(int(ids[picked][q]), int(f), int(s)) for q, f, s in zip(query, found, scores)}
    assert {(q, c, s) for q, _, c, s in brute(some, rows, 5)} <= got


def test_very_large_numbers_stay_exact():
    queries, vectors = np.array([[2 ** 26 + 1, 1]]), np.array([[2 ** 26 + 1, 0], [2 ** 26 + 1, 1], [2 ** 26, 3]])
    _, found, scores, _ = search(queries, np.array([9]), np.array([-np.inf]), np.array([0]), vectors, np.arange(3), 2)
    assert found.tolist() == [1, 0] and scores.tolist() == [(2 ** 26 + 1) ** 2 + 1, (2 ** 26 + 1) ** 2]
