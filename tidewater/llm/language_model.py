"""Language-model scores: a weighted backoff automaton over runs of up to three words.

Each word and each pair of words seen in training is a state.  It has an arc for every word that
followed it there, and a failure arc to the state of its last word, or to the root, which has an
arc for every word.  A failure arc weighs ``prior / (count + prior)`` and leads to whatever the
shorter state makes of the next word; an own arc adds ``times seen / (count + prior)``.  So the
probabilities after any words add up to one.  A text is read once from left to right: the last
two tokens are the state, and the log-probabilities of the tokens are added.

The automaton grows with the corpus, so no task holds all of it.  Texts are packed into shards;
a shard sends each of its distinct words and pairs once, as sorted hashes with their counts, to
the buckets that add them up, and gets back the totals that its own texts need.  Three words are
sent only if both pairs in them occur in other shards too, as all others are counted at home.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.words import LOWER, each_text, in_fold, ready_workers, spaced_words, utf8

#: Texts that are read together.
SHARD_BYTES = 8_000_000
#: How many times what the shorter state says counts beside the words seen, after one word and after two.
PRIORS = (20.0, 2.0)
END = np.uint64(0x51ED270B7A3C9F15)  # stands for the end of a text, which is also what a text starts after
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")
WORDS, PAIRS, TRIPLES = range(3)
SENT = pa.schema([("shard", pa.int64()), ("bucket", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
TOTALS = pa.schema([("shard", pa.int64()), ("bucket", pa.int64()), ("counts", pa.binary()), ("seen", pa.int64()),
                    ("distinct", pa.int64())])


def tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts with an end after each, and each text's number of tokens."""
    found = [spaced_words(text.translate(LOWER)) for text in each_text(texts)]
    sizes = np.array([len(words) + 1 for words in found], np.int64)
    hashes = np.full(int(sizes.sum()), END)
    at = 0
    for words in found:
        hashes[at:at + len(words)] = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        at += len(words) + 1
    return hashes, sizes


def longer(grams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of each token with the gram that ends before it; before the first token is an end."""
    mixed = (np.concatenate([[END], grams[:-1]]) * np.uint64(0x9E3779B97F4A7C15)) ^ hashes
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compressed with the bytes of equal weight side by side, as most of the high ones are zero."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _expand(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Batches as one compressed value, named by a hash of it, so that a task run again names it the same."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        for batch in batches:
            stream.write_batch(batch)
    data = sink.getvalue().to_pybytes()
    return pa.RecordBatch.from_pydict({"shard": pa.array([xxh64_intdigest(data) >> 1], pa.int64()),
                                       "texts": pa.array([data], pa.binary())})


class _Shard:
    """The tokens of a shard's texts, and which of them count as training."""

    def __init__(self, packed: pa.Table):
        self.number = packed["shard"][0].as_py()
        self.docs = pa.concat_tables([pa.ipc.open_stream(own).read_all() for own in each_text(packed["texts"])])
        self.hashes, self.sizes = tokens(self.docs["text"])
        self.pairs = longer(self.hashes, self.hashes)
        self.learnt = np.repeat(~self.docs["held_out"].to_numpy(), self.sizes)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    def shared_triples(self, alone: np.ndarray) -> np.ndarray:
        """Where a token and the two before it may occur in another shard too, given which pairs do not."""
        shared = ~alone
        shared[1:] &= ~alone[:-1]
        shared[self.starts] = False  # a text starts after an end, not after the words of another
        return shared


def language_model_scores(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` by a model of those that are not ``held_out``.

    Returned are ``doc_id``, ``held_out`` (false where the condition is null), ``n_tokens`` (words
    and an end), ``n_known`` (tokens seen in training), ``train_tokens`` (all of them), and two log10
    probabilities: ``base_score`` by single words with one added to each count, and ``score`` by the
    automaton.  Null texts are empty and consist of their end.  Repeated rows count and are scored each.
    """
    ready_workers(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       utf8("text").alias("text"))
    limit = SHARD_BYTES
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // limit
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if held and size + batch.nbytes > limit:
                yield _packed(held)
                held, size = [], 0
            held.append(batch)
            size += batch.nbytes
        if held:
            yield _packed(held)

    def messages(shard: int, kind: int, grams: np.ndarray, learnt: np.ndarray) -> list[dict]:
        """The distinct grams and how often each was learnt, cut by ranges of hashes."""
        distinct, which = np.unique(grams, return_inverse=True)
        counts = np.bincount(which, learnt, len(distinct)).astype(np.uint64)
        cuts = [0, *np.searchsorted(distinct, edges).tolist(), len(distinct)]
        return [{"shard": shard, "bucket": kind * buckets + k, "counts": _squeeze(counts[a:b]),
                 "grams": _squeeze(np.diff(distinct[a:b], prepend=np.uint64(0)))}
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]

    def told(totals: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """How often each distinct gram sent was learnt anywhere, and whether no other shard has it."""
        own = totals.filter((pc.field("bucket") >= kind * buckets) & (pc.field("bucket") < (kind + 1) * buckets))
        found = np.concatenate([np.empty(0, np.uint64), *map(_expand, each_text(own.sort_by("bucket")["counts"]))])
        return (found >> np.uint64(1)).astype(float), (found & np.uint64(1)).astype(bool)

    def send(packed: pa.Table) -> pa.Table:
        shard = _Shard(packed)
        return pa.Table.from_pylist(messages(shard.number, WORDS, shard.hashes, shard.learnt)
                                    + messages(shard.number, PAIRS, shard.pairs, shard.learnt), SENT)

    def send_triples(packed: pa.Table, totals: pa.Table) -> pa.Table:
        shard = _Shard(packed)
        alone = told(totals, PAIRS)[1][np.unique(shard.pairs, return_inverse=True)[1]]
        shared = shard.shared_triples(alone)
        grams = longer(shard.pairs, shard.hashes)[shared]
        return pa.Table.from_pylist(messages(shard.number, TRIPLES, grams, shard.learnt[shared]), SENT)

    def add(bucket: pa.Table) -> pa.Table:
        grams = [np.cumsum(_expand(own), dtype=np.uint64) for own in each_text(bucket["grams"])]
        distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.bincount(which, np.concatenate([_expand(own) for own in each_text(bucket["counts"])]), len(distinct))
        words = bucket["bucket"][0].as_py() < buckets  # totals of single words, told once
        sums = [(int(counts.sum()), int((counts > 0).sum()))] * words + [(0, 0)] * len(grams)
        reply = (2 * counts + (np.bincount(which) == 1)).astype(np.uint64)
        ends = np.cumsum([len(own) for own in grams])
        rows = [{"shard": shard, "bucket": bucket["bucket"][0].as_py(), "counts": _squeeze(reply[which[b - len(own):b]]),
                 "seen": seen, "distinct": kinds}
                for shard, own, b, (seen, kinds) in zip(bucket["shard"].to_pylist(), grams, ends, sums)]
        return pa.Table.from_pylist(rows, TOTALS)

    def read(packed: pa.Table, totals: pa.Table) -> pa.Table:
        shard = _Shard(packed)
        n, kinds = pc.max(totals["seen"]).as_py(), pc.max(totals["distinct"]).as_py()
        word = told(totals, WORDS)[0][np.unique(shard.hashes, return_inverse=True)[1]]
        pair, alone = (found[np.unique(shard.pairs, return_inverse=True)[1]] for found in told(totals, PAIRS))
        shared = shard.shared_triples(alone)
        _, first, which = np.unique(longer(shard.pairs, shard.hashes), return_index=True, return_inverse=True)
        triple = np.bincount(which, shard.learnt)
        triple[shared[first]] = told(totals, TRIPLES)[0]
        triple = triple[which]
        after_one, after_two = (np.concatenate([[0.0], counts[:-1]]) for counts in (word, pair))
        after_one[shard.starts] = word[shard.ends - 1]  # a text starts after an end,
        after_two[shard.starts] = triple[shard.starts] = 0  # where no pair is known
        root = chance = (word + 1) / (n + kinds + 1)
        for arc, state, prior in ((pair, after_one, PRIORS[0]), (triple, after_two, PRIORS[1])):
            failure = prior / (state + prior)
            chance = arc / (state + prior) + failure * chance
        add_up = lambda values: pa.array(np.add.reduceat(values, shard.starts))
        return pa.table([shard.docs["doc_id"], shard.docs["held_out"], pa.array(shard.sizes),
                         add_up((word > 0).astype(np.int64)), pa.array(np.full(len(shard.sizes), n, np.int64)),
                         add_up(np.log10(root)), add_up(np.log10(chance))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    sent = "shard long, bucket long, grams binary, counts binary"
    added = "shard long, bucket long, counts binary, seen long, distinct long"
    shards = docs.mapInArrow(pack, "shard long, texts binary").repartition("shard")
    totals = shards.groupBy("shard").applyInArrow(send, sent).groupBy("bucket").applyInArrow(add, added)
    everything = totals.agg(F.struct(F.sum("seen").alias("seen"), F.sum("distinct").alias("distinct"))).scalar()
    triples = (shards.groupBy("shard").cogroup(totals.groupBy("shard")).applyInArrow(send_triples, sent)
               .groupBy("bucket").applyInArrow(add, added))
    totals = (totals.unionByName(triples).select("shard", "bucket", "counts", everything.alias("all"))
              .select("shard", "bucket", "counts", "all.seen", "all.distinct"))
    return shards.groupBy("shard").cogroup(totals.groupBy("shard")).applyInArrow(read, SCORES)


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its score by a model of the documents outside fold 2 of 7."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return language_model_scores(spark, docs, in_fold("doc_id", 7, 2))
