"""Substring deduplication: remove passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Its minimiser is the least hash among its runs of
``RUN`` words, so equal windows have equal minimisers, and neighbours mostly share theirs.
Neighbouring windows with one minimiser travel to its bucket as one packed string, about three
times the text in all instead of fifty.  There, the strings of a minimiser are cut into their
windows again and sorted, which shows exactly which windows are equal and the least document
each occurs in.  Equal strings of a task are sent once, with a list of their places.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import each_text, ready_workers, spaced_words, utf8

WINDOW, RUN = 50, 8
#: Text that is packed together, and text whose windows share a bucket.
PACKED_BYTES, BUCKET_BYTES = 6_000_000, 6_000_000
#: Windows that are sorted at a time; the strings of a very common minimiser take several turns.
SORTED_WINDOWS = 400_000

PLACES = np.dtype([("string", "<u4"), ("doc", "<i8"), ("version", "<i8"), ("start", "<u4")])
SENT = "bucket int, minimisers binary, strings binary, places binary"
SPANS = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64())])


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ (numbers >> np.uint64(29))


def minimisers(hashes: np.ndarray, window: int, run: int) -> np.ndarray:
    """For each window of consecutive word hashes, the least hash of ``run`` consecutive words in it."""
    least = np.zeros(len(hashes) - run + 1, np.uint64)
    for k in range(run):
        least = _mixed(least + hashes[k:k + len(least)])
    width, reach = window - run + 1, 1
    while reach < width:  # from the minimum over ``reach`` places to that over up to twice as many
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def pack(docs: list[tuple[int, int, bytes]], buckets: int, window: int = WINDOW, run: int = RUN) -> Iterator[tuple]:
    """Strings of neighbouring windows with one minimiser, compressed bucket by bucket."""
    texts = [(doc, version, words) for doc, version, text in docs if len(words := spaced_words(text)) >= window]
    if not texts:
        return
    words = [word for _, _, own in texts for word in own]
    ends = np.cumsum([len(own) for _, _, own in texts])
    starts = np.concatenate([[0], ends[:-1]])
    least = minimisers(np.fromiter(map(crc32, words), np.uint64, len(words)), window, run)
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    joined, text_of = b" ".join(words), np.repeat(np.arange(len(texts)), np.diff(np.append(starts, ends[-1])))
    del words
    inside = np.arange(len(least)) + window <= ends[text_of[:len(least)]]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (text_of[1:len(least)] != text_of[:len(least) - 1])])
    first = np.flatnonzero(new & inside)
    last = np.searchsorted(np.flatnonzero(new | ~inside), first, "right")
    last = np.append(np.flatnonzero(new | ~inside), len(least))[last] - 1
    sent: list[dict[bytes, tuple[int, list]]] = [{} for _ in range(buckets)]
    cuts = zip(first.tolist(), offsets[first].tolist(), (offsets[last + window] - 1).tolist(), least[first].tolist(),
               text_of[first].tolist())
    begins = starts.tolist()
    for at, begin, end, minimiser, text in cuts:
        doc, version, _ = texts[text]
        sent[minimiser % buckets].setdefault(joined[begin:end], (minimiser, []))[1].append(
            (doc, version, at - begins[text]))
    compress = zstandard.ZstdCompressor(level=3).compress
    for bucket, strings in enumerate(sent):
        if strings:
            places = np.array([(k, *place) for k, (_, own) in enumerate(strings.values()) for place in own], PLACES)
            yield (bucket, np.array([m for m, _ in strings.values()], np.uint64).tobytes(),
                   compress(b"\n".join(strings)), compress(places.tobytes()))


def _first_docs(strings: list[bytes], docs: list[int], window: int) -> list[np.ndarray]:
    """For each string the least document of each of its windows, among all strings given."""
    words = [string.split(b" ") for string in strings]
    sizes = [len(own) - window + 1 for own in words]
    found = [np.full(size, doc, np.int64) for size, doc in zip(sizes, docs)]
    turns = -(-sum(sizes) // SORTED_WINDOWS)
    for turn in range(turns):
        windows = []
        for k, (string, own) in enumerate(zip(strings, words)):
            begin, end = 0, sum(map(len, own[:window])) + window - 1
            for at in range(sizes[k]):
                piece = string[begin:end]
                if turns == 1 or crc32(piece) % turns == turn:
                    windows.append((piece, docs[k], k, at))
                begin += len(own[at]) + 1
                end += len(own[at + window]) + 1 if at + window < len(own) else 0
        windows.sort()
        for _, equal in groupby(windows, key=lambda w: w[0]):
            _, least, k, at = next(equal)
            for _, _, k, at in equal:
                found[k][at] = least
    return found


def repeated_spans(minimiser: np.ndarray, strings: list[bytes], places: np.ndarray, window: int = WINDOW) -> list[tuple]:
    """(doc, version, start, words) of all stretches in a bucket that a lesser document has too."""
    order = np.argsort(minimiser, kind="stable")
    places = places[np.argsort(places["string"], kind="stable")]
    bounds = np.searchsorted(places["string"], np.arange(len(strings) + 1))
    edges = np.flatnonzero(np.diff(minimiser[order], prepend=np.uint64(0), append=np.uint64(0)) != 0).tolist()
    edges = sorted({0, len(order), *edges})
    spans = []
    for a, b in zip(edges, edges[1:]):
        group: dict[bytes, list[np.ndarray]] = {}
        for k in order[a:b].tolist():
            if b - a > 1 or bounds[k + 1] - bounds[k] > 1:
                group.setdefault(strings[k], []).append(places[bounds[k]:bounds[k + 1]])
        if not group:
            continue
        own = [np.concatenate(found) for found in group.values()]
        first = _first_docs(list(group), [int(found["doc"].min()) for found in own], window) if len(group) > 1 else [
            np.full(string.count(b" ") + 2 - window, found["doc"].min()) for string, found in zip(group, own)]
        for least, found in zip(first, own):
            lowest = least.min()
            for _, doc, version, start in found[found["doc"] > lowest].tolist():
                edge = np.flatnonzero(np.diff(least < doc, prepend=False, append=False)).tolist()
                spans += [(doc, version, start + x, y - x + window - 1) for x, y in zip(edge[::2], edge[1::2])]
    return spans


def repeated_passages(spark: SparkSession, docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """Stretches of words to remove: ``doc_id``, ``version`` (a hash of the text), ``start`` and ``n_words``.

    They cover every window of a document that also starts in a document with a smaller id, as
    all of them were before anything is removed.  Documents without an id neither lose words nor
    take them from others.  Rows with the same id are one document in several versions.
    """
    ready_workers(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"),
                                                   utf8("text").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(group: list) -> pa.RecordBatch:
            rows = list(pack(group, buckets, window, run))
            return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.binary() if k else pa.int32())
                                               for k in range(4)], ["bucket", "minimisers", "strings", "places"])
        group, held = [], 0
        for batch in batches:
            for doc, version, text in zip(*map(each_text, batch.columns)):
                group.append((doc, version, text))
                if (held := held + len(text)) >= PACKED_BYTES:
                    yield packed(group)
                    group, held = [], 0
        yield packed(group)

    def compare(bucket: pa.Table) -> pa.Table:
        minimiser, strings, places = [], [], []
        for own, text, found in zip(*(each_text(bucket[k]) for k in ("minimisers", "strings", "places"))):
            found = np.frombuffer(zstandard.decompress(found), PLACES).copy()
            found["string"] += len(strings)
            places.append(found)
            minimiser.append(np.frombuffer(own, np.uint64))
            strings += zstandard.decompress(text).split(b"\n")
        spans = repeated_spans(np.concatenate(minimiser), strings, np.concatenate(places), window)
        return pa.table([pa.array(column, pa.int64()) for column in zip(*spans)] or [[]] * 4, SPANS)

    return (docs.mapInArrow(send, SENT).groupBy("bucket")
            .applyInArrow(compare, "doc_id long, version long, start long, n_words long"))


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW, run: int = RUN,
                   column: str = "repeats") -> DataFrame:
    """``docs`` with a column ``repeats``: ``n_words``, ``n_removed`` and ``kept``, the words left.

    The kept words have one space between.  Null texts have no words.  A column of that name is replaced;
    give another name as ``column`` to keep it.
    """
    docs = docs.drop(column)
    spans = (repeated_passages(spark, docs, window, run).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("start", "n_words")).alias("spans")))
    kind = "n_words long, n_removed long, kept string"

    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed in batches:
            n_words, n_removed, kept = [], [], []
            for text, own in zip(each_text(texts), removed):
                words = spaced_words(text)
                keep = np.ones(len(words), bool)
                for span in own.as_py() or ():
                    keep[span["start"]:span["start"] + span["n_words"]] = False
                n_words.append(len(words))
                n_removed.append(len(words) - int(keep.sum()))
                left = words if n_removed[-1] == 0 else [words[k] for k in np.flatnonzero(keep).tolist()]
                kept.append(b" ".join(left).decode("utf-8", "replace"))
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    remove.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    spans = spans.select(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version"), "spans")
    whole = docs.select(F.struct("*").alias("doc"))
    same = (F.col("doc.doc_id") == F.col("of_doc")) & (F.xxhash64("doc.text") == F.col("of_version"))
    return (whole.join(spans, same, "left")
            .select("doc", F.arrow_udf(remove, kind)(utf8("doc.text"), "spans").alias(column))
            .select("doc.*", column))


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat a passage of an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    return remove_repeats(spark, docs).select("doc_id", "repeats.n_words", "repeats.n_removed",
                                              F.sha2("repeats.kept", 256).alias("kept_sha256"))
