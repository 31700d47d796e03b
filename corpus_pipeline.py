"""The corpus pipeline: from raw documents to token ids, each stage working on what the one before kept."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import encoded, word_tokenizer
from tidewater.llm.decontamination import remove_contaminated
from tidewater.llm.quality import THRESHOLD, fit_quality, quality_score
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.substrings import remove_repeats
from tidewater.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; null texts are scored like empty ones."""
    machine = fit_quality(spark, docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    return docs.where(quality_score(spark, "text", machine) >= THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the least id; rows without an id stay.

    Rows are told apart by id and text, so a text that shares its id with a near duplicate stays.  Of rows with
    equal id and text one stays.
    """
    texts = near_duplicates(spark, docs).where("doc_id is not null").groupBy("doc_id", "version", "stays").count()
    odd = texts.where("not stays or count > 1").select(F.col("doc_id").alias("of_doc"), "version", "stays")
    of = (F.col("row.doc_id") == F.col("of_doc")) & (F.xxhash64("row.text") == F.col("version"))
    rows = docs.select(F.struct("*").alias("row"))
    repeated = rows.join(odd.where("stays"), of, "left_semi").select("row.*").dropDuplicates(["doc_id", "text"])
    return rows.join(odd, of, "left_anti").select("row.*").unionByName(repeated)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; texts without any stay as they are, and emptied ones go."""
    column = max(docs.columns, key=len) + "_repeats"  # longer than any name there
    found, cut = remove_repeats(spark, docs, column=column), F.col(column)["n_removed"] > 0
    return (found.where(~cut | (F.col(column)["kept"] != ""))
            .withColumn("text", F.when(cut, F.col(column)["kept"]).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark; null texts hold none."""
    return remove_contaminated(spark, docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document left; null texts have none."""
    return docs.select("doc_id", encoded(spark, "text", word_tokenizer()).alias("e")).select(
        "doc_id", "e.n_tokens", "e.ids", "e.decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("substring dedup", drop_repeats),
    ("benchmark decontamination", drop_benchmark_texts),
    ("BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared folder and reading it again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
