"""Token counts of every prefix against the tokenizer library, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailboard.llm import token_counts

PARTS = ["a", "'", "re", "s", "ll", " ", "  ", "\n", "\t", "é", "日本", "1", "23", "!", "<|endoftext|>", "<|", "the", "ing", " hello", "World", "\xa0", "😀", "d", "ve", "\r\n", "՘", "Ᲊ", "\x1c", "\x85"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    return [None, "", " ", "it's we're 'real' 'til", "aaaa" * 2000, *("".join(pick.choices(PARTS, k=pick.randint(1, 14))) for _ in range(300)), "same", "same"]


def sizes(tokenizer, texts):
    return [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_every_prefix_has_its_exact_count(path, texts):
    with open(path, encoding="utf-8") as file:
        counts = token_counts.PrefixCounts(file.read(), token_counts.character_classes())
    tokenizer = Tokenizer.from_file(path)
    texts = [t for t in texts if t and len(t) < 1000]
    for text, changes in zip(texts, counts.count(texts), strict=True):
        assert np.cumsum(np.frombuffer(changes, np.int16)).tolist() == sizes(tokenizer, [text[: k + 1] for k in range(len(text))]), text


def test_counts_and_budgets_of_documents(spark, path, texts):
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    counted = token_counts.counted(docs, path)
    budget, first = F.lit(3), F.lit(5)
    rows = counted.select("*", token_counts.characters_within(F.col("prefix_tokens"), budget).alias("fit"), token_counts.tokens_until(F.col("prefix_tokens"), first).alias("head")).collect()
    whole = sizes(tokenizer, [t or "" for t in texts])
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_tokens, row.n_bytes) == (whole[row.doc_id], len(text.encode()))
        if len(text) < 1000:
            prefixes = sizes(tokenizer, [text[:k] for k in range(len(text) + 1)])
            assert row.fit == max(k for k, n in enumerate(prefixes) if n <= 3)
            assert row.head == prefixes[min(5, len(text))]
    assert token_counts.counted(docs.limit(0), path).count() == 0
