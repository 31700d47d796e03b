import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.simhash import anchors, components, fingerprint_of, near_duplicates, spanning_links


def by_hand(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(prints):
    """Least index reachable over links of at most three bits, by comparing all pairs."""
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_equal_comparing_all_pairs(spark):
    chance = random.Random(6)
    base = [[f"w{chance.randrange(999)}" for _ in range(120)] for _ in range(12)]
    texts = [None, "", " \n", "one", "One", "two words", "\x1cA b\x85c É d"]
    for _ in range(300):
        words = list(chance.choice(base))
        for _ in range(chance.randrange(5)):
            words[chance.randrange(len(words))] = f"w{chance.randrange(999)}"
        texts.append(" ".join(words[chance.randrange(3):]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints, roots = [by_hand(t) for t in texts], grouped([by_hand(t) for t in texts])
    rows = near_duplicates(spark, docs.withColumn("root", F.lit(1)).withColumn("fingerprint", F.lit(2))).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in rows} == dict(enumerate(zip(prints, roots)))
    assert 20 < len(set(roots)) < len(set(prints))


def test_near_fingerprints_share_an_anchor(spark):
    chance = random.Random(8)
    pairs = []
    for _ in range(500):
        a = b = chance.getrandbits(64)
        for _ in range(3):
            b ^= 1 << chance.randrange(64)
        pairs.append(tuple(int(np.uint64(x).astype(np.int64)) for x in (a, b)))
    frame = spark.createDataFrame(pairs, "a long, b long")
    shared = frame.select(F.arrays_overlap(anchors(F.col("a")), anchors(F.col("b"))).alias("ok"),
                          F.size(anchors(F.col("a"))).alias("n")).collect()
    assert all(r.ok for r in shared) and max(r.n for r in shared) == 32


def test_links_span_a_dense_group_without_all_pairs():
    prints = np.array([(1 << a) | (1 << b) for a in range(40) for b in range(a)], np.uint64)
    links = spanning_links(prints)
    assert len(links) == len(prints) - 1


def test_components_of_chains_and_empty_tables(spark):
    links = [(k + 1, k) for k in range(200)] + [(500, 900), (900, 700), (-3, 900)]
    found = components(spark, spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {k: 0 for k in range(1, 201)} | {k: -3 for k in (500, 700, 900)}
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(spark, odd).collect()) == [
        (0, 0), (0, 4), (4, 4), (4, 4)]


def test_a_very_long_text():
    assert fingerprint_of(b"a b c " * 50_000) == by_hand("a b c " * 50_000)
