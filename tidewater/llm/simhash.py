"""SimHash near-duplicates by anchor-point covering.

Fingerprints that differ in at most three bits differ in at most one bit in one of two
31-bit halves.  The anchors of a half are the words of the perfect Hamming code of length 31:
every half is within one bit of exactly one anchor (the covering radius), so two halves one
bit apart are both within two bits of a common anchor.  Each distinct fingerprint goes to
every anchor within that distance, one or sixteen a half, and is compared only there.

An anchor returns just enough links to connect its near fingerprints, never all pairs, and
connected components join the links of all anchors.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.words import LOWER, each_text, ready_workers, spaced_words, utf8
from tidewater.session import work_dir

SHINGLE, MAX_BITS, HASH_SEED = 3, 3, 42
HALF = 31


def fingerprint_of(text: bytes, shingle: int = SHINGLE) -> int:
    """A bit is set if over half of the hashed shingles have it; a text without words has none."""
    words = spaced_words(text.translate(LOWER))
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        ends.append(at := at + 1 + len(word))
    starts = [0, *(end + 1 for end in ends)]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:])]
                      or [xxh64_intdigest(joined, HASH_SEED)], "<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        total += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(spark: SparkSession, text: Column | str, shingle: int = SHINGLE) -> Column:
    """The SimHash of each text as a 64-bit number."""
    ready_workers(spark)

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text, shingle) for text in each_text(texts)], pa.int64())

    hashed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(hashed, "long")(utf8(text))


def anchors(print_: Column) -> Column:
    """The anchors within two bits of either half, each with the number of its half."""
    found = []
    for half in range(2):
        bits = F.shiftrightunsigned(print_, 32 * half).bitwiseAND(F.lit((1 << HALF) - 1))
        # A word belongs to the code if the numbers of its set bits, from 1, cancel out under exclusive or.
        rest = sum((F.bit_count(bits.bitwiseAND(F.lit(sum(1 << (i - 1) for i in range(1, HALF + 1) if i >> k & 1)))) % 2
                    * (1 << k) for k in range(5)), F.lit(0))
        flip = lambda i: F.expr("1L") * F.pow(F.lit(2.0), i - 1).cast("long")
        one = F.when(rest == 0, bits).otherwise(bits.bitwiseXOR(flip(rest)))
        pairs = F.filter(F.sequence(F.lit(1), F.lit(HALF)), lambda i: (rest != 0) & (i < i.bitwiseXOR(rest)) & (i != rest))
        two = F.transform(pairs, lambda i: bits.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(rest))))
        found.append(F.transform(F.concat(F.array(one), two), lambda word: word + F.lit(half << 32)))
    return F.concat(*found)


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect whatever is within ``max_bits``, one for each fingerprint at most.

    Each fingerprint reached takes the unreached ones near it, so a dense group is soon used up.
    """
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= max_bits
            if near.any():
                reached += list(left[near])
                links += [(int(here), int(other)) for other in left[near]]
                left = left[~near]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each anchor; the rows come sorted by anchor, whose last group may go on in the next batch."""
    anchor, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def compare(size: int) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(anchor[:size], prepend=-1, append=-1))
        starts, ends = edges[:-1], edges[1:]
        several = ends - starts > 1
        links = [link for a, b in zip(starts[several].tolist(), ends[several].tolist())
                 for link in spanning_links(prints[a:b])]
        columns = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["a", "b"])

    for batch in batches:
        anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if whole:
            yield compare(whole)
            anchor, prints = anchor[whole:], prints[whole:]
    yield compare(len(anchor))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for the nodes of links ``a``, ``b``.

    In turns, every node hands the least node it knows to its greater and to its lesser
    neighbours, until only links to roots are left.  That takes as many turns as the logarithm
    of the longest chain.
    """
    work_dir(spark)
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        greater = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = greater.groupBy("node").agg(F.min("root").alias("least"))
        lesser = greater.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        links = lesser.where("node != root").distinct().checkpoint()
    return links


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``version``, ``fingerprint`` (a number), ``component_id`` and ``stays`` for each row of ``docs``.

    Texts whose fingerprints differ in at most three bits are linked, and documents that links
    connect share the least ``doc_id`` among them.  Null and empty texts have fingerprint 0 and
    are linked like others.  A missing id is never the least; rows with equal ids stay apart.
    ``version`` is a hash of the text.  ``stays`` is true for one text of each group, of the least id (of several
    with that id, one), and for rows without an id.
    """
    work_dir(spark)
    printed = docs.select("doc_id", F.xxhash64("text").alias("version"),
                          fingerprint(spark, "text", shingle).alias("fingerprint")).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "version"))).alias("least_doc"))
    dealt = distinct.select(F.explode(anchors(F.col("fingerprint"))).alias("anchor"), "fingerprint")
    links = (dealt.repartition("anchor").sortWithinPartitions("anchor", "fingerprint")
             .mapInArrow(_links, "a long, b long"))
    roots = components(spark, links)
    member = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "least_doc", F.coalesce("root", "fingerprint").alias("root")))
    least = member.groupBy("root").agg(F.min("least_doc").alias("least"))
    stays = F.col("doc_id").isNull() | (F.struct("doc_id", "version") == F.col("least"))
    return printed.join(member.join(least, "root").select("fingerprint", "least"), "fingerprint").select(
        "doc_id", "version", "fingerprint", F.col("least.doc_id").alias("component_id"), stays.alias("stays"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash in hexadecimal and the least document it is connected to."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return near_duplicates(spark, docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
