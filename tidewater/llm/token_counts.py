"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word; dynamic programming keeps,
for each position, the best score of any split up to there and its number of pieces.  Ties
go to the split whose last piece is the longest, unknown characters cost ten more than the
worst piece and are spelt in bytes if the vocabulary has them, or else taken together.  So
counts equal those of the ``tokenizers`` library's Unigram model behind its Metaspace rule.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewater.llm.words import each_text, ready_workers, utf8

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
#: Counted words that a task keeps at a time; beyond that it starts anew.
KEPT_WORDS = 500_000


class UnigramCounter:
    """Counts the pieces of the best split of a word."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        if pieces:
            self.pieces.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        names = {piece for piece, _ in pieces}
        self.in_bytes = all(f"<0x{b:02X}>" in names for b in range(256))
        self.kept: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces of the best split.  Matches come by their end, so one pass over them is enough."""
        size = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, match in self.pieces.iter(word) if len(self.pieces) else ():
            ends[last + 1].append(match)
        best, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            top, at, single = -math.inf, end, False
            for length, score in sorted(ends[end], key=lambda match: -match[0]):
                single |= length == 1
                if score + best[end - length] > top:
                    top, at = score + best[end - length], end - length
            missing = not single and self.unknown + best[end - 1] > top
            if missing:
                top, at = self.unknown + best[end - 1], end - 1
                added = len(word[at].encode()) if self.in_bytes else not unknown[at]
            else:
                added = 1
            best[end], count[end], unknown[end] = top, count[at] + added, missing
        return count[size]

    def count_text(self, text: str) -> int:
        """Blanks become a mark that starts a word; a text that does not start with one gets one."""
        text = text.replace(BLANK, " ")
        words = (text if text.startswith(" ") else " " + text)[1:].split(" ") if text else ()
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        total = 0
        for word in words:
            if (n := self.kept.get(word)) is None:
                n = self.kept[word] = self.count(BLANK + word)
            total += n
        return total


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file in their order, scored as words are by Zipf's law.

    A file of merges ranks its pieces but has no probabilities; the logarithm of a rank's
    inverse stands for them.
    """
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -math.log(i + 1)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i))]


def token_count(spark: SparkSession, text: Column | str, vocabulary: list[tuple[str, float]]) -> Column:
    """The number of tokens of each text under ``vocabulary``; 0 for a null or empty text."""
    ready_workers(spark)
    pieces = spark.sparkContext.broadcast(vocabulary)  # a tokenizer's vocabulary, whatever the corpus

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramCounter(pieces.value)
        for batch in batches:
            yield pa.array([counter.count_text(t.decode("utf-8", "replace")) for t in each_text(batch)], pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")(utf8(text))


def token_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of tokens under the 32,000-piece vocabulary in TOKENIZER_DIR."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return docs.select("doc_id", token_count(spark, "text", vocabulary).alias("n_tokens"))
