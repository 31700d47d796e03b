"""Filter interaction audit: what each quality filter removes, alone and behind the others.

Every document gets one bit for each filter that it fails.  Filters on a text set theirs in one
scan; the repeated texts come from an existential self-join, a left-semi join on the text's hash,
the exact text and a smaller id.  Counting the combinations of bits is enough to tell what any
order of the filters would keep, so the documents are never run through the orders themselves.
"""

from __future__ import annotations

import os
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import column_words

#: A text that more than this share of all documents have is compared by a broadcast.  As its copies are
#: part of the corpus, all such texts together are at most the inverse times the mean text in size.
COMMON = 0.01


def repeats_earlier(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is also that of a row with a smaller ``doc_id``, without their texts.

    ``docs`` has ``doc_id``, ``text`` and ``version``, a hash of the text.  A null id is no smaller or greater.
    """
    common = docs.groupBy("version").count().where(F.col("count") > COMMON * docs.count()).select(
        "version", F.lit(True).alias("common"))
    docs = docs.join(F.broadcast(common), "version", "left")
    rare, often = docs.where("common is null").drop("common"), docs.where("common").drop("common")

    def first(docs: DataFrame) -> DataFrame:  # grouped by what it is joined on, so the texts are shuffled once
        return docs.where("doc_id is not null").groupBy("version", "text").agg(F.min("doc_id").alias("first")).select(
            F.col("version").alias("of"), F.col("text").alias("same"), "first")

    earlier = (F.col("version") == F.col("of")) & (F.col("text") == F.col("same")) & (F.col("first") < F.col("doc_id"))
    return (rare.join(first(rare), earlier, "left_semi")
            .unionByName(often.join(F.broadcast(first(often)), earlier, "left_semi")).drop("text"))


def failure_counts(docs: DataFrame, filters: dict[str, Column], labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and by the set of filters they fail: ``fails``, ``docs``, ``good`` and ``toxic``.

    ``docs`` has ``doc_id``, ``source`` and ``text``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    ``filters`` names conditions on ``text`` under which a document fails.  In ``fails``, bit k stands for
    the k-th of them, and one more for a text that an earlier document has.
    A null text or source is empty.  Each of several equal rows counts, and none repeats another with its id.
    A document is good or toxic if any of its labels says so.
    """
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    own = sum((F.when(F.coalesce(fails, F.lit(False)), 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    rows = docs.select("doc_id", "version", "part", own.alias("fails"), F.lit(1).alias("n"))
    again = repeats_earlier(docs).select("doc_id", "version", "part", F.lit(1 << len(filters)).alias("fails"), F.lit(0).alias("n"))
    rows = rows.unionByName(again).groupBy("doc_id", "version", "part").agg(
        F.bit_or("fails").alias("fails"), F.sum("n").alias("n"))
    labels = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return rows.join(labels, "doc_id", "left").groupBy("part", "fails").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"))


def order_effects(counts: DataFrame, letters: str) -> DataFrame:
    """What each step of each order of the filters does in each part, from the counts of failures.

    ``letters`` has one letter for each bit of ``fails``.  Returned are ``part``, ``filter_order``, ``step``
    (from 1), and numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it, but
    were removed before), ``unique_fails`` (fail only it), ``good_lost`` and ``toxic_lost`` (removed by it), and
    ``shapley``, what the step's filter removes summed over all orders.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))

    def bits(names: Column) -> Column:
        return sum((F.when(F.contains(names, F.lit(letter)), 1 << k).otherwise(0) for k, letter in enumerate(letters)), F.lit(0))

    steps = (counts.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("counts"))
             .select("part", "counts", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("own", bits(F.col("letter")))
             .withColumn("before", bits(F.expr("left(filter_order, step - 1)"))))

    def total(field: str, which) -> Column:
        return F.aggregate(F.filter("counts", which), F.lit(0).cast("long"), lambda sum_, c: sum_ + c[field])

    def reached(c: Column) -> Column:
        return c.fails.bitwiseAND(F.col("before")) == 0

    def fails(c: Column) -> Column:
        return c.fails.bitwiseAND(F.col("own")) != 0

    steps = steps.select(
        "part", "filter_order", "step", "letter",
        total("docs", lambda c: reached(c) & ~fails(c)).alias("kept"),
        total("docs", lambda c: reached(c) & fails(c)).alias("removed"),
        total("docs", lambda c: ~reached(c) & fails(c)).alias("redundant"),
        total("docs", lambda c: c.fails == F.col("own")).alias("unique_fails"),
        total("good", lambda c: reached(c) & fails(c)).alias("good_lost"),
        total("toxic", lambda c: reached(c) & fails(c)).alias("toxic_lost"))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def text_filters() -> dict[str, Column]:
    """Too few words, too repetitive, too many capitals, and signs of markup or code."""
    text, words = F.col("text"), column_words(F.col("text"))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.char_length(text), "D": text.rlike("[#$%&*|]")}


def filter_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Every order of the four text filters and the removal of repeated texts, by source."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    return order_effects(failure_counts(docs, text_filters(), labels), "ABCDE")
