import os
import random

import pytest
from tokenizers import Tokenizer

from tidewater.llm.bpe import PrefixEncoder, encoded, word_tokenizer


def test_equals_the_tokenizers_library(spark, sf_small):
    chance = random.Random(3)
    letters = "aaabbthein's't 'll12²½ßİΣς́e \u0085​\x1c\n\t漢字😀é<|>¡ªµ"
    texts = ["".join(chance.choice(letters) for _ in range(chance.randrange(40))) for _ in range(400)]
    texts += ["", "a<|endoftext|>b <|startoftext|>", "<|endof<|endoftext|>", "ab" * 9000, "x", "x"]
    texts += [r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()]
    library = Tokenizer.from_file(word_tokenizer())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", encoded(spark, "text", word_tokenizer()).alias("e")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.e.n_tokens, row.e.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.e.decoded == library.decode(ids, skip_special_tokens=False)


def test_null_text_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None)], "doc_id long, text string")
    row = docs.select(encoded(spark, "text", word_tokenizer()).alias("e")).first().e
    assert tuple(row) == (0, "", "")
    assert docs.limit(0).select(encoded(spark, "text", word_tokenizer())).count() == 0


def merge_by_rank(word, merges):
    """Byte-pair encoding as it is defined: again and again the leftmost pair of the lowest rank."""
    parts = list(word)
    while True:
        ranks = [(merges.index(pair), at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        if not ranks:
            return parts
        at = min(ranks)[1]
        parts[at:at + 2] = ["".join(parts[at:at + 2])]


@pytest.mark.parametrize("seed", range(20))
def test_equals_merging_by_rank(seed):
    chance = random.Random(seed)
    tokens, merges = list("abc"), []
    for _ in range(12):
        pair = (chance.choice(tokens), chance.choice(tokens))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    words = ["".join(chance.choice("abc") for _ in range(chance.randrange(1, 12))) for _ in range(300)]
    encoder = PrefixEncoder({t: i for i, t in enumerate(tokens)}, merges)
    for word, found in encoder.encode(words):
        assert found == merge_by_rank(word, merges)
