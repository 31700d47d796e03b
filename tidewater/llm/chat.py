"""Chat formatting: the best branch of every reply tree as one training text.

Messages point to the message they answer.  Iterated self-joins double how far each pointer
reaches, so every message learns its root, depth and summed score in as many rounds as the
logarithm of the longest path.  The leaves of a tree are ranked by the score of their path;
the same pointers, from the farthest to the nearest, then list the messages of the chosen ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import ready_workers
from tidewater.session import work_dir

START, BREAK, END = "<|start|>", "\n", "<|end|>\n"
#: Control strings of this and other common templates, with the backslashes that escape them.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, so that none is left as it is."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return re.sub(CONTROL.replace(r"(\\*)", r"\\(\\*)"), r"\1\2\3", text)


def _same_message(a: DataFrame, b: DataFrame, pointer: str) -> Column:
    return a.conv_id.eqNullSafe(b.conv_of) & (a[pointer] == b.message_of)


def _reach(messages: DataFrame) -> list[DataFrame]:
    """Pointers 1, 2, 4, ... messages up.  The last has none left: its steps and totals go to the root."""
    known = messages.select(F.col("conv_id").alias("conv_of"), F.col("message_id").alias("message_of"))
    start = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    tables = [start.join(known, _same_message(start, known, "parent_id"), "left")
              .select("conv_id", "message_id", F.col("message_of").alias("up"), "total", F.lit(1).alias("steps"))
              .checkpoint()]
    waiting = tables[0].where("up is not null").count()
    while waiting:
        near = tables[-1]
        far = near.select(F.col("conv_id").alias("conv_of"), F.col("message_id").alias("message_of"),
                          F.col("up").alias("far_up"), F.col("total").alias("far_total"),
                          F.col("steps").alias("far_steps"))
        tables.append(near.join(far, _same_message(near, far, "up"), "left")
                      .select("conv_id", "message_id", F.col("far_up").alias("up"),
                              (F.col("total") + F.coalesce("far_total", F.lit(0.0))).alias("total"),
                              (F.col("steps") + F.coalesce("far_steps", F.lit(0))).alias("steps")).checkpoint())
        before, waiting = waiting, tables[-1].where("up is not null").count()
        if waiting == before:  # what is left answers itself in a circle
            break
    return tables


def best_paths(spark: SparkSession, messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Returned are ``conv_id``, ``branch`` (1 is the best), ``position`` (from 1, the root), ``role``
    and ``text``.  A path's score is the sum over its messages, null as 0; ties go to the smaller
    id of the leaf.  A message whose parent is missing starts a tree.  Messages without an id and
    circles of replies are left out; of messages with the same id the first by role and text counts.
    """
    work_dir(spark)
    messages = (messages.where(F.col("message_id").isNotNull()).groupBy("conv_id", "message_id")
                .agg(F.min(F.struct("role", "text", "parent_id", "score")).alias("m"))
                .select("conv_id", "message_id", "m.*"))
    tables = _reach(messages)
    whole = tables[-1].where("up is null")
    parents = tables[0].where("up is not null").select(F.col("conv_id").alias("conv_of"), F.col("up").alias("message_of"))
    ranked = Window.partitionBy("conv_id").orderBy(F.desc("total"), "message_id")
    path = (whole.join(parents, _same_message(whole, parents, "message_id"), "left_anti")
            .withColumn("branch", F.row_number().over(ranked)).where(F.col("branch") <= branches)
            .select("conv_id", "branch", "message_id"))
    for table in reversed(tables[:-1]):
        table = table.select(F.col("conv_id").alias("conv_of"), F.col("message_id").alias("message_of"), "up")
        path = (path.join(table, _same_message(path, table, "message_id"), "left")
                .select("conv_id", "branch", F.explode(F.array("message_id", "up")).alias("message_id"))
                .where("message_id is not null"))
    depth = whole.select(F.col("conv_id").alias("conv_of"), F.col("message_id").alias("message_of"),
                         F.col("steps").alias("position"))
    path = path.join(depth, _same_message(path, depth, "message_id")).drop("conv_of", "message_of")
    texts = messages.select(F.col("conv_id").alias("conv_of"), F.col("message_id").alias("message_of"), "role", "text")
    return path.join(texts, _same_message(path, texts, "message_id")).select(
        "conv_id", "branch", "position", "role", "text")


def format_paths(paths: DataFrame) -> DataFrame:
    """Each path as one text: ``conv_id``, ``branch``, ``formatted`` and ``loss``.

    ``loss`` lists where the assistant's escaped texts stand (``start``, ``n_chars``), in order: the
    part that a model learns to say.  Null roles and texts are empty.
    """
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(BREAK))
    turns = (paths.select("conv_id", "branch", "position", F.coalesce(F.col("role") == "assistant", F.lit(False))
                          .alias("learnt"), head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
             .withColumn("n_head", F.char_length("head")).withColumn("n_body", F.char_length("body"))
             .withColumn("size", (F.col("n_head") + F.col("n_body") + len(END)).cast("long")))
    before = (Window.partitionBy("conv_id", "branch").orderBy("position")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turns = turns.withColumn("start", F.sum("size").over(before) - F.col("n_body") - len(END))
    rows = F.array_sort(F.collect_list(F.struct(
        "position", F.concat("head", "body", F.lit(END)).alias("turn"), "learnt", "start", "n_body")))
    return turns.groupBy("conv_id", "branch").agg(rows.alias("rows")).select(
        "conv_id", "branch", F.array_join("rows.turn", "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r.learnt),
                    lambda r: F.struct(r.start.alias("start"), r.n_body.cast("long").alias("n_chars"))).alias("loss"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    turns = (turn.removeprefix(START).partition(BREAK)[::2] for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def read_back(spark: SparkSession, formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: turns, text to learn, and their digests."""
    ready_workers(spark)
    kind = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, masks in batches:
            rows = []
            for text, mask in zip(texts, masks):
                text, turns, learnt = text.as_py(), sha256(), []
                said = parse(text)
                for role, words in said:
                    turns.update(f"{role}\n{words}\n".encode())
                for span in mask.as_py():
                    learnt.append(unescape(text[span["start"]:span["start"] + span["n_chars"]]))
                learnt = "".join(learnt)
                rows.append({"n_turns": len(said), "turns_sha256": turns.hexdigest(), "loss_chars": len(learnt),
                             "loss_sha256": sha256(learnt.encode()).hexdigest(), "formatted_chars": len(text)})
            yield pa.array(rows, pa.struct([(n, pa.string() if "sha" in n else pa.int64()) for n in (
                "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")]))

    read.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    said = formatted.select("conv_id", "branch", F.arrow_udf(read, kind)("formatted", "loss").alias("said"))
    return said.select("conv_id", "branch", "said.*")
