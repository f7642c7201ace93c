"""Code lengths and predictions for many languages and scripts, against a plain dictionary version.

The languages are made up: each draws its words from a few syllables of one script.
"""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trailboard.llm import language_id
from trailboard.llm.batches import utf8

#: First letter of a script, and how many letters of it are used.
SCRIPTS = {"latin": (0x61, 26), "greek": (0x3B1, 24), "cyrillic": (0x430, 32), "hebrew": (0x5D0, 27), "arabic": (0x627, 20), "hindi": (0x915, 36), "thai": (0xE01, 40), "kanji": (0x4E00, 300)}


def sentence(language: str, seed: int, n: int) -> str:
    first, letters = SCRIPTS[language.split("-")[0]]
    own = random.Random(language)
    syllables = ["".join(chr(first + own.randrange(letters)) for _ in range(2)) for _ in range(25)]
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    languages = [f"{script}-{k}" for script in SCRIPTS for k in range(3)]
    found = [(k, sentence(languages[k % 24], k, 25), languages[k % 24]) for k in range(24 * 12)]
    return found + [(1000, "", "latin-0"), (1001, None, "latin-0"), (1002, "ab", None), (None, "ab", "latin-1"), (1003, "A\x00b\tÉ", "latin-0")]


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return language_id.train(docs.where("doc_id div 24 % 3 != 2"))


def plain_bits(texts: list[str], text: str) -> float:
    """Bits of a text by its bytes' shares in their longest known contexts, with exclusion of what those contexts know."""
    def padded(t):
        return b"   " + bytes(32 if b < 32 else b + 32 if 65 <= b < 91 else b for b in t.encode())

    counts = collections.defaultdict(collections.Counter)
    for t in map(padded, texts):
        for at in range(3, len(t)):
            for length in range(4):
                counts[t[at - length : at]][t[at]] += 1

    def share(context: bytes | None, byte: int) -> float:
        if context is None:
            return 1 / 256
        shorter = context[1:] if context else None
        if context not in counts:
            return share(shorter, byte)
        seen = counts[context]
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / total
        return len(seen) / total * share(shorter, byte) / (1 - sum(share(shorter, b) for b in seen))

    t = padded(text)
    return sum(-math.log2(share(t[at - 3 : at], t[at])) for at in range(3, len(t)))


def test_code_lengths_equal_a_plain_version_for_many_scripts(model, rows):
    assert len(model) == 24
    texts = [sentence("kanji-1", 5, 4), "", "q", "éà Ab", sentence("thai-0", 9, 6), "\x01\x02"]
    bits = language_id.text_bits(model, *utf8(pa.array(texts)))
    for name in ("latin-0", "kanji-1", "thai-2"):
        learned = [t for k, t, lang in rows if lang == name and t and k is not None and k // 24 % 3 != 2]
        assert np.allclose(bits[:, list(model).index(name)], [plain_bits(learned, t) for t in texts], rtol=1e-5)


def test_every_language_is_told_from_those_of_its_script(spark, model, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").where("doc_id div 24 % 3 = 2 and doc_id < 288")
    got = docs.select("lang", language_id.predicted(model, F.col("text"), spark)["lang"].alias("found")).collect()
    assert len(got) == 96 and all(r.lang == r.found for r in got)


def test_a_text_longer_than_a_step_counts_whole(model):
    short, long = sentence("greek-0", 1, 20) + " ", (sentence("greek-0", 1, 20) + " ") * 4000
    bits = language_id.text_bits(model, *utf8(pa.array([short, long])))
    again = language_id.text_bits(model, *utf8(pa.array([short * 2])))[0] - bits[0]
    assert np.allclose(bits[1], bits[0] + 3999 * again)


def test_the_sample_is_bounded(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "if(id % 3 = 0, 'a', 'b') AS lang")
    model = language_id.train(docs, max_docs=80)
    assert list(model) == ["a", "b"]
    # The first byte of every text is a 't' after three spaces; n documents give it the share n / (n + 1).
    first = model["b"].code_lengths(np.array([0x20202074], np.uint32))[0]
    assert math.isclose(first, -math.log2(80 / 81), rel_tol=1e-3)
