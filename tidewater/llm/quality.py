"""Quality classifier: a factorisation machine over words and the structure of a text.

Every feature has a weight and a short vector; two features of a text interact by the
product of their vectors.  The sum over all pairs follows from the sum of the vectors and
the sum of their squares, so a score takes time in proportion to the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import each_text, in_fold, ready_workers, spaced_words, utf8

#: Labelled documents that the classifier is fitted on, at most.  Their features go to the driver.
MAX_LABELLED = 6000
BUCKETS, FACTORS, EPOCHS, RATE, SEED = 1 << 16, 8, 6, 0.1, 7
#: From this score on, a document counts as good.
THRESHOLD = 0.3
LEVELS = 16


def structure(text: bytes, words: list[bytes], distinct: set[bytes]) -> list[float]:
    """Shares and sizes between 0 and 1 that describe a text whatever its words mean."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, n_words, lines = max(1, len(text)), max(1, len(words)), text.split(b"\n")
    ends_odd = sum(not chr(word[-1]).isalnum() for word in words if word[-1] < 128)
    return [
        min(1.0, np.log1p(len(text)) / 14), min(1.0, len(text) / n_words / 24), len(distinct) / n_words,
        counts[65:91].sum() / n, counts[48:58].sum() / n, ends_odd / n_words,
        min(1.0, 4 * (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) / n),
        len(set(lines)) / len(lines), min(1.0, len(lines) / n_words),
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
    ]


def features(text: bytes) -> np.ndarray:
    """Bucket numbers of the distinct words, after those of the structure, which stand for levels."""
    words = spaced_words(text)
    distinct = set(words)
    shape = [level + LEVELS * k for k, value in enumerate(structure(text, words, distinct))
             for level in (min(LEVELS - 1, int(value * LEVELS)),)]
    hashed = np.fromiter(map(crc32, distinct), np.uint32, len(distinct)) % (BUCKETS - 1024) + 1024
    return np.concatenate([np.array(shape, np.int64), np.unique(hashed).astype(np.int64)])


N_SHAPE = len(structure(b"", [], set()))


def hashed_metadata(columns: Sequence[str]) -> Column:
    """A bucket for each column's value (null has its own), between those of structure and words."""
    first = N_SHAPE * LEVELS
    return F.array(*[F.crc32(F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("\0"))).cast("binary"))
                     % (1024 - first) + first for name in columns]).cast("array<long>")


def _values(n: int, n_single: int = N_SHAPE) -> np.ndarray:
    """The first features, of metadata and structure, count 1 each; the words of a text have length 1 together."""
    values = np.ones(n, np.float32)
    values[n_single:] = 1 / np.sqrt(max(1, n - n_single))
    return values


class FactorisationMachine:
    """Binary classifier; ``table`` has a row for each bucket: its weight, then its vector.

    ``metadata`` names the columns whose values are features too.
    """

    def __init__(self, buckets: int = BUCKETS, factors: int = FACTORS, seed: int = SEED, metadata: Sequence[str] = ()):
        self.bias, self.metadata = 0.0, tuple(metadata)
        self.n_single = N_SHAPE + len(self.metadata)
        self.table = np.random.default_rng(seed).normal(0, 0.05, (buckets, 1 + factors)).astype(np.float32)
        self.table[:, 0] = 0

    def score(self, found: np.ndarray) -> float:
        """Probability of class 1 for one text's buckets."""
        scaled = self.table[found] * _values(len(found), self.n_single)[:, None]
        total = scaled.sum(0)
        pairs = (total[1:] @ total[1:] - np.square(scaled[:, 1:]).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + total[0] + pairs, -30, 30))))

    def fit(self, texts: list[np.ndarray], classes: list[int], epochs: int = EPOCHS, rate: float = RATE) -> None:
        """Stochastic gradient descent with a step for each weight that shrinks with its past gradients."""
        seen, seen_bias, order = np.full_like(self.table, 1e-2), 1e-2, np.random.default_rng(SEED)
        for _ in range(epochs):
            for k in order.permutation(len(texts)):
                found, values = texts[k], _values(len(texts[k]), self.n_single)[:, None]
                rows = self.table[found]
                error = self.score(found) - classes[k]
                slope = np.empty_like(rows)
                slope[:, :1] = error * values
                scaled = rows[:, 1:] * values
                slope[:, 1:] = error * values * (scaled.sum(0) - scaled)
                seen[found] += np.square(slope)
                seen_bias += error ** 2
                self.table[found] = rows - rate * slope / np.sqrt(seen[found])
                self.bias -= rate * error / np.sqrt(seen_bias)


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                max_labelled: int = MAX_LABELLED, metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Fit on labelled documents outside fold 0 of 5, ``max_labelled`` of them at most, chosen by a hash of their id.

    Features are the words and structure of a text, and the values of the columns named as ``metadata``.
    Rows without id or label are left out.  Of several labels of a document the lowest counts, and of several
    texts the first in order.  Without any labelled document every score is 0.5.
    """
    ready_workers(spark)
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", 5, 0))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([features(text) for text in each_text(texts)], pa.list_(pa.int64()))

    extract.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    rows = (docs.select("doc_id", F.struct("text", hashed_metadata(metadata).alias("about")).alias("doc"))
            .join(F.broadcast(chosen), "doc_id")  # max_labelled rows of two numbers
            .groupBy("doc_id", "quality").agg(F.min("doc").alias("doc"))
            .select("doc_id", "quality", "doc.about", F.arrow_udf(extract, "array<long>")(utf8("doc.text")).alias("found"))
            .collect())
    rows.sort(key=lambda row: row.doc_id)
    machine = FactorisationMachine(metadata=metadata)
    if rows:
        machine.fit([np.array(row.about + row.found, np.int64) for row in rows], [int(row.quality) for row in rows])
    else:
        machine.table[:] = 0
    return machine


def quality_score(spark: SparkSession, text: Column | str, machine: FactorisationMachine) -> Column:
    """Probability that a text is good.  Null counts as an empty text, which gets a score too.

    The columns that the machine knows as metadata are read beside the text.
    """
    ready_workers(spark)
    fitted = spark.sparkContext.broadcast(machine)  # a table of fixed size

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, about in batches:
            yield pa.array([fitted.value.score(np.concatenate([np.array(own.as_py(), np.int64), features(text)]))
                            for text, own in zip(each_text(texts), about)], pa.float64())

    score.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(utf8(text), hashed_metadata(machine.metadata))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score and class, and whether its label was kept out of the fitting."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    machine = fit_quality(spark, docs, spark.read.parquet(os.path.join(root, "labels.parquet")))
    scored = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"),
                         quality_score(spark, "text", machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
