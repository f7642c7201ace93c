"""Phrase mining against a count of every phrase, on small texts made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailboard.llm import phrases


def rows() -> list[tuple]:
    pick = random.Random(3)
    some = "red Green blue ocean over the hill of Ümlaut x".split()
    texts = [pick.choice([" ", "  ", "\t"]).join(pick.choices(some, k=pick.randint(1, 40))) + pick.choice([".", "\n", ", the hill", ""]) for _ in range(120)]
    odd = [None, "", " ,\n", "alone", "over the hill " * 3000, "The THE the", "a,b a.b a b", "word\x85word word\x85word"]
    return [(k, t, [None, "en", "xy"][k % 3]) for k, t in enumerate([*texts, *odd, *texts[:5]])]


def counted(table: list[tuple], longest: int) -> dict:
    """Occurrences by language and phrase (a tuple of words), and of all words under the empty tuple."""
    found = collections.Counter()
    for _, text, lang in table:
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            own = [w for w in re.split("[ \t]", piece) if w]
            found[lang or "und", ()] += len(own)
            for size in range(1, longest + 1):
                found.update((lang or "und", tuple(own[i : i + size])) for i in range(len(own) - size + 1))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), "doc_id long, text string, lang string").withColumns({"size": F.lit("x"), "n": F.lit(1)})


@pytest.mark.parametrize(("longest", "least", "proposed"), [(3, 10, 2), (4, 3, 5), (3, 2, 1 << 30), (1, 5, 2)])
def test_frequent_phrases_match_a_full_count(docs, monkeypatch, longest, least, proposed):
    monkeypatch.setattr(phrases, "PROPOSED", proposed)  # with none proposed, further passes must find every longer phrase
    got = {(r.lang, tuple(r.phrase.split(" ")) if r.size else ()): r.n for r in phrases.frequent_phrases(docs, least, longest, known_bits=1 << 12).collect()}
    assert got == {k: n for k, n in counted(rows(), longest).items() if n and (n >= least or not k[1])}


def test_collocations_match_their_definition(docs):
    n = counted(rows(), 3)
    expected = []
    for lang in ("und", "en", "xy"):
        own = {p: a for (x, p), a in n.items() if x == lang and len(p) > 1 and a >= 10}
        scored = []
        for p, a in own.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in own.items()):
                continue
            score, k = min((10**6 * a * a // (n[lang, p[:k]] * n[lang, p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), n[lang, p[:k]], n[lang, p[k:]]))
        expected += [(lang, i + 1, p.decode(), -a, l, r, n[lang, ()], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:7])]
    assert sorted(map(tuple, phrases.collocations(phrases.frequent_phrases(docs), 7).collect())) == sorted(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_019, 3_000_000_037, 3_000_000_077
    frequent = spark.createDataFrame([("en", 0, "", 10**12), ("en", 1, "u", l), ("en", 1, "v", r), ("en", 2, "u v", a)], "lang string, size int, phrase string, n long")
    assert phrases.collocations(frequent, 5).first()["score"] == 10**6 * a * a // (l * r)


def test_empty_table(docs):
    assert phrases.collocations(phrases.frequent_phrases(docs.limit(0)), 5).count() == 0


def test_hashes_depend_on_language_and_order():
    data = np.frombuffer(b"a b b a", np.uint8)
    own = phrases._Words(data, np.array([0, 3, 7]), ["en", "de"])
    assert len(set(own.hash.tolist())) == 4 and own.linked.tolist() == [True, False, True]
