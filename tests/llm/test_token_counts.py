import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tidewater.llm.token_counts import UnigramCounter, load_vocabulary, token_count


def library(vocabulary, **options):
    tokenizer = Tokenizer(models.Unigram(vocabulary, **options))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
    return tokenizer


@pytest.mark.parametrize("seed", range(12))
def test_equals_the_library_with_ties_and_unknown_characters(seed):
    chance = random.Random(seed)
    pieces = {"".join(chance.choice("▁abcé") for _ in range(chance.randrange(1, 5))) for _ in range(25)}
    vocabulary = [("<unk>", 0.0)] + [(p, float(-chance.randrange(1, 6))) for p in sorted(pieces)]
    counter, tokenizer = UnigramCounter(vocabulary), library(vocabulary, unk_id=0)
    for _ in range(300):
        text = "".join(chance.choice("  abcé漢\n▁") for _ in range(chance.randrange(20)))
        assert counter.count_text(text) == len(tokenizer.encode(text).ids), text


def test_documents_under_a_public_vocabulary(spark, sf_small):
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = library(vocabulary, unk_id=0, byte_fallback=True)
    texts = [r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()]
    texts += [None, "", " ", "a  b", "😀\t漢字", "ab" * 20_000, "x", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for doc_id, n in docs.select("doc_id", token_count(spark, "text", vocabulary)).collect():
        assert n == len(tokenizer.encode(texts[doc_id] or "").ids), (texts[doc_id] or "")[:80]
    assert docs.limit(0).select(token_count(spark, "text", vocabulary)).count() == 0
