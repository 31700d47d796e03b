"""Benchmark decontamination: find benchmark passages in training texts with suffix arrays.

The training texts are dealt into shards.  Each shard gets a suffix array of its
words, and every suffix of every benchmark item is looked up in it by binary
search.  That yields all places where a window of the item stands verbatim, and,
by following matches from one suffix to the next, the longest match per item.

Two exact prunings keep the arrays small: words that no item uses become 0, which
matches nothing, and suffixes too short to hold a window before the next such word
are left out.  Suffixes are ordered by their first ``window`` words, so a key's size
does not depend on how long the items are.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm.words import each_text, plain_words, ready_workers, utf8

#: Consecutive words that count as contamination; a shorter item counts as a whole.
WINDOW = 10
#: Benchmark text that is broadcast at once; a larger benchmark takes several blocks.
BLOCK_BYTES = 32_000_000
#: Training words in one suffix array; a longer text gets an array of its own.
SHARD_WORDS = 500_000


class Block:
    """Benchmark items as sequences of word numbers, four bytes each, big-endian so that bytes sort as numbers."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.items = []
        for item_id, text in items:
            if words := plain_words(text):
                numbers = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
                self.items.append((item_id, len(words), np.array(numbers, ">u4").tobytes()))
        self.shortest = min((min(n, window) for _, n, _ in self.items), default=window)


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Block]:
    items, size = [], 0
    for item_id, text in benchmark.select("item_id", utf8("text")).toLocalIterator():
        items.append((item_id, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield Block(items, window)
            items, size = [], 0
    yield Block(items, window)


def _search(shard: list[np.ndarray], block: Block) -> list[tuple[np.ndarray, dict]]:
    """For each text of the shard: which words are hit, and per item the longest match and its start."""
    starts = np.cumsum([0, *(len(text) + 1 for text in shard)])
    words = np.zeros(starts[-1], ">u4")
    for start, text in zip(starts, shard):
        words[start:start + len(text)] = text
    places = np.arange(len(words))
    ends = np.minimum.accumulate(np.where(words == 0, places, len(words))[::-1])[::-1]
    packed, hit, longest = words.tobytes(), np.zeros(len(words), bool), [{} for _ in shard]
    starts = starts.tolist()

    def suffix(place: int) -> bytes:
        return packed[4 * place:4 * (place + block.window)]

    array = sorted(places[ends - places >= block.shortest].tolist(), key=suffix)
    for item_id, n_words, item in block.items if array else ():
        window, before = min(block.window, n_words), {}
        for at in range(n_words - window + 1):
            sought = item[4 * at:4 * (at + window)]
            first = bisect_left(array, sought, key=suffix)
            last = bisect_left(array, sought + b"\xff", first, key=suffix)
            before = {place: before.get(place - 1, window - 1) + 1 for place in array[first:last]}
            for place, length in before.items():
                hit[place:place + window] = True
                text = bisect_right(starts, place) - 1
                if length > longest[text].get(item_id, (0, 0))[0]:
                    longest[text][item_id] = (length, place + window - length - starts[text])
    return [(hit[start:start + len(text)], best) for start, text, best in zip(starts, shard, longest)]


def benchmark_matches(spark: SparkSession, text: Column | str, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> Column:
    """A column that says where benchmark passages stand in ``text``.

    It is a struct of ``n_words``; ``spans``, the hit stretches of words, apart from each
    other and in order; and ``items``, for each item with a window in the text its longest
    verbatim match (``n_words``) and where that starts.  ``benchmark`` has ``item_id`` and
    ``text``.  Null and empty texts and items have no words and match nothing; an item
    without an id hits words and is listed under a null id; repeated items count once.
    """
    ready_workers(spark)
    item_type = benchmark.schema["item_id"].dataType
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("n_words", T.LongType())])
    found = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(span)),
                          T.StructField("items", T.ArrayType(T.StructType([T.StructField("item_id", item_type),
                                                                           *span.fields])))])
    result = F.lit(None).cast(found)
    for block in _blocks(benchmark, window, block_bytes):
        result = _block_matches(spark.sparkContext.broadcast(block), found)(utf8(text), result)
    return result


def _block_matches(broadcast, found: T.StructType):
    """A function of the text and its matches in earlier blocks; it adds those of one more block."""
    arrow = to_arrow_type(found)

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        block = broadcast.value
        for texts, earlier in batches:
            rows, shard, size = [], [], 0

            def close() -> None:
                for hit, best in _search(shard, block):
                    rows.append(_add(hit, best, earlier[len(rows)].as_py()))
                shard.clear()

            for text in each_text(texts):
                words = plain_words(text)
                shard.append(np.fromiter(map(block.numbers.get, words, repeat(0)), np.uint32, len(words)))
                if (size := size + len(words)) >= SHARD_WORDS:
                    close()
                    size = 0
            close()
            yield pa.array(rows, arrow)

    search.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(search, found)


def _add(hit: np.ndarray, best: dict, earlier: dict | None) -> dict:
    for span in earlier["spans"] if earlier else ():
        hit[span["start"]:span["start"] + span["n_words"]] = True
    for item in earlier["items"] if earlier else ():
        match = (item["n_words"], item["start"])
        best[item["item_id"]] = max(match, best.get(item["item_id"], match), key=lambda m: (m[0], -m[1]))
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
    return {"n_words": len(hit), "spans": [{"start": a, "n_words": b - a} for a, b in zip(edges[::2], edges[1::2])],
            "items": [{"item_id": k, "n_words": n, "start": at} for k, (n, at) in best.items()]}


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any benchmark item, with their columns as they are."""
    return docs.where(F.size(benchmark_matches(spark, "text", benchmark, window).spans) == 0)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many stand in benchmark passages, and a digest of the items found."""
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    found = (spark.read.parquet(os.path.join(root, "documents.parquet"))
             .select("doc_id", benchmark_matches(spark, "text", benchmark).alias("found")))
    ids = F.array_sort(F.array_distinct(F.transform("found.items", lambda x: x.item_id.cast("string"))))
    ids = F.filter(ids, lambda x: x.isNotNull())
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, span: n + span.n_words)
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"),
                        F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        F.col("found.spans").alias("spans"), F.col("found.items").alias("items"))
