"""License scans: find short licence notices in texts, also slightly misspelt ones.

A notice may differ from its wording by a few edits.  Cut into one piece more than the edits
allowed, at least one piece must stand in the text unchanged.  One pass of an Aho-Corasick
automaton finds these pieces; around each, the regex library's bounded-error matching then
verifies the whole notice and says where it stands.  Exact phrases are notices without edits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm.words import each_text, plain_words, ready_workers, utf8

#: Phrases that must stand word for word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may hold edits, as lower-case words, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version": "apache",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under the gnu general public license version": "gnu-gpl",
    "licensed under the gnu lesser general public license": "gnu-lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-grant",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "all rights reserved": "reserved-notice",
}
#: Characters of a notice for each edit allowed.
CHARS_PER_EDIT = 12

MATCH = T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType()),
                      T.StructField("text", T.StringType()), T.StructField("edits", T.IntegerType()),
                      T.StructField("closeness", T.DoubleType()), T.StructField("exact", T.BooleanType())])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])


class Notices:
    """The automaton of all seeds and a bounded-error pattern for each notice."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], chars_per_edit: int):
        self.rules = [(f" {text} ", label, 0, None) for text, label in phrases.items()]
        for text, label in notices.items():
            edits = len(text) // chars_per_edit
            pattern = regex.compile(f"(?:{regex.escape(text)}){{e<={edits}}}", regex.BESTMATCH)
            self.rules.append((text, label, edits, pattern))
        seeds: dict[str, list[tuple[int, int]]] = {}
        for rule, (text, _, edits, _) in enumerate(self.rules):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(text[start:end], []).append((rule, start))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def scan(self, words: list[bytes]) -> list[dict]:
        """All matches in the words of a text, by the place of their seeds."""
        text = f" {b' '.join(words).decode('utf-8', 'replace')} "
        found, matched_to = [], [0] * len(self.rules)
        for last, (length, places) in self.seeds.iter(text):
            for rule, offset in places:
                notice, label, edits, pattern = self.rules[rule]
                start = last + 1 - length - offset  # where the notice begins if no edit comes before the seed
                if pattern is None:
                    found.append((start + 1, label, notice.strip(), 0, notice, True))
                elif last >= matched_to[rule]:
                    begin = max(0, start - edits, matched_to[rule])
                    if match := pattern.search(text, begin, start + len(notice) + 2 * edits):
                        matched_to[rule] = match.end()
                        found.append((match.start(), label, match.group(), sum(match.fuzzy_counts), notice, False))
        if not found:
            return []
        spaces = np.flatnonzero(np.array(list(text)) == " ")
        return [{"label": label, "word": min(len(words), max(1, int(np.searchsorted(spaces, at, "right")))) - 1,
                 "text": there, "edits": edits, "closeness": 1 - edits / len(notice), "exact": exact}
                for at, label, there, edits, notice, exact in found]


def license_matches(spark: SparkSession, text: Column | str, phrases: dict[str, str] | None = None,
                    notices: dict[str, str] | None = None, chars_per_edit: int = CHARS_PER_EDIT) -> Column:
    """A struct of ``n_words`` and ``matches``: every phrase and notice found in ``text``.

    A match has its label, the word it starts in (from 0), the text found, its edits, how close
    it is to the wording (1 is exact) and whether it is one of the exact phrases.  Texts are
    compared as lower-cased words with one space between.  A null or empty text has no matches.
    """
    ready_workers(spark)
    rules = (PHRASES if phrases is None else phrases, NOTICES if notices is None else notices, chars_per_edit)
    arrow = to_arrow_type(FOUND)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Notices(*rules)
        for batch in batches:
            words = map(plain_words, each_text(batch))
            yield pa.array([{"n_words": len(w), "matches": known.scan(w)} for w in words], arrow)

    scan.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, FOUND)(utf8(text))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how often and where exact licence phrases stand, and the labels of all notices."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    found = docs.select("doc_id", license_matches(spark, "text").alias("found")).select("doc_id", "found.*")
    exact = F.filter("matches", lambda m: m.exact)

    def labels(matches: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))))

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda m: m.word)).alias("first_word"),
        F.array_max(F.transform(exact, lambda m: m.word)).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.closeness)), F.lit(0.0)).alias("score"),
        "matches")
