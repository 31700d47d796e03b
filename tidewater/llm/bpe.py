"""Byte-pair encoding and decoding that encodes the shared prefixes of words once.

In byte-pair encoding, whether two tokens may stand side by side depends on those two
alone.  So the encoding of a prefix is known from its last token: what stands before that
token is the encoding of a shorter prefix.  The distinct words of a batch form a trie; it is
walked depth first, each node keeping only the last token of its prefix (found when a longer
one first asks for it), and a word's encoding is read back from the nodes above it.  The sorted words stand for the trie: a
node's children are neighbours there, and the walk goes back up to what a word shares with
the one before.

Cutting a text into words, the merge list and the special tokens come from the tokenizer's
own file, and the result equals that of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.words import each_text, groups, ready_workers, spaced_words, utf8

#: Encoded words that a task keeps at a time; beyond that it keeps those of the texts at hand.
KEPT_WORDS = 200_000
#: Pairs of tokens of which a task keeps whether they may stand side by side.
KEPT_PAIRS = 100_000
#: Neighbouring words that are encoded together.
SORTED_WORDS = 20_000
#: Prefixes at the end of a word that are only encoded when another needs them.
NESTED = 100
#: Text whose words are encoded together; the more, the more prefixes they share.
GROUP_BYTES = 4_000_000
#: What the library would neither compose nor treat as white space: cut here, without asking it.
_PLAIN = regex.compile(r"[!-~¡-ÿ]+")


class PrefixEncoder:
    """Encodes words with a merge list whose merges only use tokens of earlier merges."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        self.vocabulary, self.end = vocabulary, word_end
        self.rank = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.made = {}
        for (left, right), rank in self.rank.items():
            self.made.setdefault(left + right, (rank, left, right))
        self.longest = max(map(len, vocabulary), default=0)
        self.known: dict[tuple[str, str], bool] = {}
        self.tokens = set(vocabulary) - self.made.keys()
        for token, (rank, left, right) in self.made.items():  # in the order of the merges
            if left in self.tokens and right in self.tokens and self._border_holds(left, right, (rank, 1)):
                self.tokens.add(token)

    def adjacent(self, left: str, right: str) -> bool:
        """Whether encoding ``left + right`` leaves the two tokens as they are."""
        if (found := self.known.get((left, right))) is None:
            if len(self.known) > KEPT_PAIRS:
                self.known.clear()
            found = self.known[left, right] = self._border_holds(left, right, (len(self.rank), 0))
        return found

    def _border_holds(self, a: str, b: str, until: tuple[int, int]) -> bool:
        """Whether no merge across the border of two tokens comes before ``until``.

        Their own merges are undone from the last to the first; a merge across the border must
        come after the one that used up either side.  Of equal merges the leftmost comes first,
        which the second number stands for.
        """
        never, given = len(self.rank), (-1, "", "")
        while (self.rank.get((a, b), never), 1) >= until:
            from_a, from_b = self.made.get(a, given), self.made.get(b, given)
            if from_a[0] < 0 and from_b[0] < 0:
                return True
            if from_a[0] > from_b[0]:
                until, a = (from_a[0], 0), from_a[2]
            else:
                until, b = (from_b[0], 2), from_b[1]
        return False

    def last_token(self, word: str, end: int, last: list[str | None], suffix: str = "") -> str:
        """The last token of ``word[:end] + suffix``; ``last`` has or gets those of the prefixes that it takes to tell."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + suffix
            if token in self.tokens:
                if start and last[start] is None:
                    last[start] = self.last_token(word, start, last)
                if not start or self.adjacent(last[start], token):
                    return token
        raise ValueError(f"the vocabulary lacks {word[end - 1] + suffix!r}")

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with its tokens."""
        last, before = [""], ""
        for word in sorted(set(words)):
            if word + self.end in self.tokens:  # no shorter prefix has a say
                yield word, [word + self.end]
                continue
            inner = len(word) - bool(self.end)  # with a word end, the last character is a symbol of its own
            shared, most = 0, min(len(last) - 1, inner)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            last += [None] * (inner - shared)
            for end in range(shared + 1, inner - NESTED):  # of long words, so that few prefixes wait for each other
                last[end] = last[end] or self.last_token(word, end, last)
            tokens, at = [], len(word)
            if self.end:
                tokens.append(self.last_token(word, at, last, self.end))
                at -= len(tokens[0]) - len(self.end)
            while at:
                if last[at] is None:
                    last[at] = self.last_token(word, at, last)
                tokens.append(last[at])
                at -= len(last[at])
            yield word, tokens[::-1]
            before = word


class WordPieces:
    """A tokenizer file's rules, applied to one white-space separated piece of text at a time."""

    def __init__(self, file: str):
        rules = json.loads(file)
        model = rules["model"]
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.encoder = PrefixEncoder(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.library = Tokenizer.from_str(file)
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.ids = {token: str(number) for token, number in (model["vocab"] | self.special).items()}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cut = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = {c: "".join(p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(chr(c)))
                        for c in range(256) if _PLAIN.fullmatch(chr(c))}
        self.kept: dict[bytes, tuple[int, str, str]] = {}

    def _words(self, piece: str) -> list[str]:
        if _PLAIN.fullmatch(piece):
            return [word.translate(self.letters) for word in self.cut.findall(piece.lower())]
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(
            self.library.normalizer.normalize_str(piece))]

    def learn(self, pieces: set[bytes]) -> None:
        """Encode the pieces that are not known yet."""
        if len(self.kept) > KEPT_WORDS:
            self.kept = {piece: self.kept[piece] for piece in pieces if piece in self.kept}
        for some in batched(sorted(pieces.difference(self.kept)), SORTED_WORDS):
            self._learn(some)

    def _learn(self, pieces: Iterable[bytes]) -> None:
        split = {}
        for piece in pieces:
            if piece.isalpha():  # ASCII letters only
                split[piece] = [piece.lower().decode()]
                continue
            text = piece.decode("utf-8", "replace")
            parts = self.cut_special.split(text) if "<|" in text and self.cut_special else [text]
            split[piece] = [word for part in parts if part for word in
                            ([part] if part in self.special else self._words(part))]
        words = {word for found in split.values() for word in found} - self.special.keys()
        own = {name: (1, self.ids[name], name) for name in self.special}
        for word, tokens in self.encoder.encode(words):
            own[word] = (len(tokens), " ".join([self.ids[token] for token in tokens]), " ".join(tokens))
        for piece, words in split.items():
            if len(words) == 1:
                self.kept[piece] = own[words[0]]
            else:
                found = [own[word] for word in words]
                self.kept[piece] = (sum([n for n, _, _ in found]), " ".join([i for _, i, _ in found]),
                                    " ".join([names for _, _, names in found]))

    def encode(self, texts: list[bytes]) -> Iterator[list[tuple[int, str, str]]]:
        """For each text, the number of tokens, their ids and their names of each piece that has any.

        Names with a space between are the decoded text, as the file names no other decoder.
        """
        texts = [spaced_words(text) for text in texts]
        self.learn(set().union(*texts))
        for pieces in texts:
            yield [found for found in map(self.kept.__getitem__, pieces) if found[0]]


@lru_cache(maxsize=1)
def _pieces(file: str) -> WordPieces:
    return WordPieces(file)


def encoded(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """A struct of ``n_tokens``, ``ids`` (decimal, with a space between) and ``decoded``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file with word ends.  Special
    tokens are not added, but those that a text spells out are recognised.  A null text is
    like an empty one: no tokens, and an empty string for both texts.
    """
    ready_workers(spark)
    with open(tokenizer, encoding="utf-8") as file:  # one file of a few MB, whatever the corpus
        rules = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(rules.value)
        for batch in batches:
            for texts in groups(each_text(batch), GROUP_BYTES):  # ids are longer than texts, so each group goes at once
                n_tokens, ids, decoded = [], [], []
                for found in pieces.encode(texts):
                    n_tokens.append(sum([n for n, _, _ in found]))
                    ids.append(" ".join([i for _, i, _ in found]))
                    decoded.append(" ".join([d for _, _, d in found]))
                yield pa.StructArray.from_arrays([pa.array(n_tokens, pa.int64()), pa.array(ids, pa.string()),
                                                  pa.array(decoded, pa.string())], ["n_tokens", "ids", "decoded"])
        pieces.kept.clear()  # the worker lives on, for tasks that need its memory
        pieces.encoder.known.clear()

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "n_tokens long, ids string, decoded string")(utf8(text))


def word_tokenizer() -> str:
    """The path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens and digests of the token ids and of the text decoded from them."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return (docs.select("doc_id", encoded(spark, "text", word_tokenizer()).alias("e"))
            .select("doc_id", "e.n_tokens", F.sha2("e.ids", 256).alias("ids_sha256"),
                    F.sha2("e.decoded", 256).alias("decoded_sha256")))
