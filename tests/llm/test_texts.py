"""Text operators against plain versions of themselves, on small texts made up for the tests.

Every table has the odd rows that real ones have: null and empty texts, repeated rows, ties and long texts.
"""

import base64
import collections
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trailboard.llm.batches import utf8
from trailboard.llm import byte_bpe, context_tree, fingerprints, jaccard_join, language_id, quality_rules, repeated_passages, sequences, slack_packing, token_matrices, toxicity, word_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYLLABLES = {"en": "the an ing er on th wh re".split(), "de": "der ein ung sch ä ich keit ü".split()}


def words(seed: int, n: int, lang: str = "en") -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    shared = " ".join(words(2, 60))
    rows = [" ".join(base), " ".join(near), " ".join(base), f"First {shared} end", f"Other, {shared} tail of it", None, "", " \n ", "one", "One", "a" * 700, "ab" * 200, "short text of four"]
    rows += [" ".join(words(10 + k, 80, "de" if k % 2 else "en")).capitalize() + ".\nIt's 12 'lines'  \n" for k in range(30)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # `lang` and `n_chars` are filled; the other columns clash with names that operators use inside.
    rows = [(k, t, "de" if k % 2 == 0 else "en", k) for k, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long").withColumns({"length": F.lit(1), "node": F.lit("x"), "row": F.lit(2)})


def test_repeated_passages_match_a_count_of_all_windows(docs, texts):
    raw = {k: (t or "").encode() for k, t in texts}
    count = collections.Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    for row in repeated_passages.without_repeats(docs).collect():
        text = raw[row.doc_id]
        gone = {j for i in range(len(text) - 199) if count[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(row.kept) == bytes(b for j, b in enumerate(text) if j not in gone)
        assert sum(x.length for x in row.removed) == len(gone)


def test_links_match_all_pairs(docs, texts):
    sets = {}
    for k, t in texts:
        own = (t or "").lower().split()
        sets[k] = {tuple(own[i : i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())
    links = {k: {k} for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_rows(docs).collect()}
    assert {k: n for k, (_, n) in got.items()} == {k: len(v) - 1 for k, v in links.items()}
    assert all(got[a][0] == got[b][0] for a in links for b in links[a])
    assert len({c for c, _ in got.values()}) == len(texts) - 4  # a near and an exact copy, two texts around one long passage, "one" in two spellings


def test_links_of_shared_and_null_keys(spark):
    one, two, three = (words(60 + k, 90) for k in range(3))
    near = [[*x[:40], "other", *x[41:]] for x in (one, two, three)]
    own = [(7, one), (1, near[0]), (7, two), (2, near[1]), (None, three), (None, near[2]), (None, three), (3, words(70, 90))]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in own], "doc_id long, text string")
    got = collections.Counter(tuple(r) for r in jaccard_join.similar_rows(docs).collect())
    assert got == {(7, 1, 1): 1, (1, 1, 1): 1, (7, 2, 1): 1, (2, 2, 1): 1, (None, None, 2): 3, (3, 3, 0): 1}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    base = words(5, 200)
    rows = [(k, " ".join([*base[:k], f"x{k}", *base[k + 1 :]])) for k in range(40)]
    got = jaccard_join.similar_rows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_byte_bpe_encodes_like_the_library_and_decodes_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    rows = ["".join(pick.choice("  \n\t\0'''srelvtmd aé9١中.,! \x1c😀") for _ in range(pick.randint(0, 40))) for _ in range(300)]
    rows += ["a" * 3000, "'ll" * 300, "", None]
    bpe = byte_bpe.ByteBpe(spark, path)
    ids = spark.createDataFrame([(t,) for t in rows], "text string").select("text", bpe.encode(F.col("text")).alias("ids"))
    for row in ids.select("*", bpe.decode(F.col("ids")).alias("again")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.again).decode() == (row.text or "")


def test_quality_measures_match_plain_counts(docs, texts):
    for row in quality_rules.measured(docs).collect():
        text = dict(texts)[row.doc_id] or ""
        own = re.findall(quality_rules.WORD, text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        lines = [x for x in text.split("\n") if re.search(quality_rules.WORD, x)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_stop_words_judge_only_languages_that_have_some(spark, tmp_path):
    text = " ".join(f"sana{k}" for k in range(80))  # made up, without any stop word
    rows = [(1, text, "fi"), (2, text, "en"), (3, text, None), (4, f"{text} the and of", "en"), (5, "sana " * 80, "fi")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in quality_rules.quality_verdicts(spark, str(tmp_path)).where("kept").collect()} == {1, 4}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = [(k, " ".join(words(k, 30, lang)), lang) for k, lang in enumerate(["en", "de"] * 60)]
    rows += [(1000, None, "en"), (1001, "12 ...", None), (1002, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 60"))
    got = docs.select("doc_id", "lang", language_id.predicted(model, F.col("text"), spark).alias("own")).collect()
    assert all(r.own.lang == r.lang and 0.5 < r.own.score <= 1 for r in got if r.doc_id < 1000)
    assert {r.own.lang for r in got if r.doc_id >= 1000} == {"und"}
    none = language_id.train(docs.limit(0))
    assert docs.select(language_id.predicted(none, F.col("text"), spark)["lang"]).distinct().first()[0] == "und"


def test_toxic_passages_are_found_on_held_out_texts(spark):
    # "grumblo" and words beginning with "snark" are the made-up insults of this test.
    rows = []
    for k in range(400):
        own = words(k, 60)
        if k % 4 == 0:
            own[20:20] = ["grumblo", f"snark{own[0]}", "grumblo"]
        rows.append((k, " ".join(own), int(k % 4 == 0)))
    docs = spark.createDataFrame([*rows, (998, None, 0), (999, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id % 3 > 0"))
    got = docs.where("doc_id % 3 = 0 or doc_id > 900").select("doc_id", "toxic", toxicity.toxicity(model, F.col("text"), spark).alias("score")).collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in got)
    assert toxicity.segments([2.0, -1.0, 2.0, 3.0], [0, 1, 2, 50], neutral=-0.1) == [(0, 2, 3.0), (50, 50, pytest.approx(3.0))]


def plain_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """The passage with the greatest score, the shortest of equal ones, and then those to its left and right."""
    best, at = 0.0, None
    for a in range(len(scores)):
        for b in range(a + 1, len(scores) + 1):
            if sum(scores[a:b]) > best or (at and sum(scores[a:b]) == best and b - a < at[1] - at[0]):
                best, at = sum(scores[a:b]), (a, b)
    if not at:
        return []
    a, b = at
    return [*plain_segments(scores[:a]), (a, b - 1, best), *((b + x, b + y, s) for x, y, s in plain_segments(scores[b:]))]


def test_passages_match_a_search_of_all_and_take_linear_time():
    pick = random.Random(11)
    for _ in range(300):
        scores = [float(pick.choice([-9, -4, -2, -1, 1, 3, 5, 8])) + pick.random() / 64 for _ in range(pick.randint(1, 14))]
        found = toxicity.segments(scores, list(range(len(scores))))
        assert [x[:2] for x in found] == [x[:2] for x in plain_segments(scores)]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in plain_segments(scores)])

    def seconds(n: int) -> float:  # on a total that keeps falling
        scores = [1.0, -3.0] * n
        began = time.process_time()
        assert len(toxicity.segments(scores, list(range(len(scores))))) == n
        return time.process_time() - began

    assert seconds(40_000) < 12 * seconds(10_000) + 0.05


def test_a_later_passage_of_repeated_words_is_found():
    model = toxicity.ToxicityModel({"vile": (9.0, 4.0), "foul": (9.0, 4.0)}, scale=0.01)
    text = " ".join(["foul vile", *["calm"] * 400, "vile, foul!", *["calm"] * 50, "vile"])
    assert [x[:2] for x in model.passages(text)] == [(0, 1), (402, 403)]
    assert model.passages(None) == [] == model.passages("")


def test_packing_is_complete_and_best_fit_matches_one_by_one():
    def one_by_one(counts, capacity):
        room = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [k for k, r in enumerate(room) if r >= length]
                if fits:
                    room[min(fits, key=lambda k: room[k])] -= length
                else:
                    room.append(capacity - length)
        return sorted(room)

    pick = random.Random(3)
    for _ in range(200):
        capacity = pick.randint(5, 60)
        counts = {pick.randint(1, capacity): pick.randint(1, 9) for _ in range(pick.randint(1, 12))}
        for plan in (token_matrices.best_fit_decreasing, slack_packing.least_slack):
            placed, room = collections.Counter(), []
            for count, copies in plan(counts, capacity):
                placed.update({length: n * count for length, n in copies.items()})
                room += [capacity - sum(length * n for length, n in copies.items())] * count
            assert placed == counts and min(room) >= 0
            if plan is token_matrices.best_fit_decreasing:
                assert sorted(room) == one_by_one(counts, capacity)
    assert sequences._slots([]) == {}


def test_word_ids_match_the_library_for_marks_cases_and_scripts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = word_tokens.WordIds(file.read())
    pick = random.Random(3)
    parts = ["the", "ung", "É", "é", "ÿ÷", "Ã", "e\u0301", "ß", "İ", "Σ", "中", "9", ".", ",", "!!", "$$$", "*", "'s", "'", "-", "\u00a0", "\t", " ", " ", "\n", "😀"]
    rows = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]
    for _ in range(2):  # new words, then remembered ones
        found, edges = known.encode(*utf8(pa.array(rows)))
        for row, a, b in zip(rows, edges, edges[1:], strict=False):
            assert found[a:b].tolist() == known.tokenizer.encode(row, add_special_tokens=False).ids, row


def test_matrices_hold_every_document_in_full(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = collections.defaultdict(dict)
    for row in token_matrices.matrices(docs, path, capacity=64).collect():
        ids = np.frombuffer(row.ids, "<u2").tolist()
        assert row.cumulative_lengths[0] == 0 and row.cumulative_lengths[-1] == len(ids) <= 64
        for key, piece, a, b in zip(row["keys"], row.pieces, row.cumulative_lengths, row.cumulative_lengths[1:], strict=False):
            found[key][piece] = ids[a:b]
    for key, text in texts:
        assert [x for _, piece in sorted(found[key].items()) for x in piece] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    placed = slack_packing.packed(docs, path, capacity=64).groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")).alias("end"), F.sum("length").alias("total"))
    assert placed.where("end != total or end > 64").count() == 0


def test_fingerprints_are_equal_for_equal_texts_and_alike_for_edited_ones(spark):
    one, other = " ".join(words(1, 200)), " ".join(words(2, 200))
    rows = [(one, one), (one, one[:600] + other[600:]), (one, other), (None, ""), ("", one), ("ab", "ab"), ("ab", "cd")]
    prints = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    same, edited, different, *rest = (r[0] for r in prints.select(fingerprints.likeness("a", "b")).collect())
    assert same == 1 and 0.2 < edited < 0.8 and different < 0.1 and rest == [1.0, 0.0, 1.0, 0.0]


def test_context_tree_scores_and_word_baseline(docs, texts):
    training = docs.where("doc_id % 5 != 1")
    tokens = {k: re.findall(quality_rules.WORD, (t or "").encode().lower().decode()) + [None] for k, t in texts}  # A-Z only
    seen = collections.Counter(w for k, own in tokens.items() if k % 5 != 1 for w in own)
    total = sum(seen.values())
    rows = context_tree.scored(docs, training).collect()
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own))
        assert row.score < 0
    held_out = [r for r in rows if r.doc_id % 5 == 1 and r.doc_id > 12]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_context_tree_probabilities_add_up_to_one():
    data = np.frombuffer(b"some text and some more text\n", np.uint8)
    strings = context_tree.strings(data, np.array([0, len(data)]))
    every = (strings[7] & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
    text = np.unique(np.concatenate([strings, every]))
    chances, shorter = context_tree.weigh(text, np.isin(text, strings).astype(float))
    # The text is short: sum the decisions of all groups as Spark does for many.
    key, group = np.unique(shorter.key, return_inverse=True)
    tree = context_tree.ContextTree.of(context_tree.Decisions(key, *(np.bincount(group, x) for x in shorter[1:])))
    own = np.isin(text, every)
    assert np.exp(tree.log_probability(text[own], chances[own])).sum() == pytest.approx(1, abs=1e-3)


def plain_context_tree(training: list[bytes], texts: list[bytes]) -> list[float]:
    """Log10 probabilities by a context tree that keeps every decision in a dictionary."""

    def path(text: bytes, i: int):
        context = bytes(text[i - k] if i >= k else 10 for k in range(1, 6))
        for bit in range(8):
            yield context, 1 << bit | text[i] >> (8 - bit), text[i] >> (7 - bit) & 1

    counts = collections.defaultdict(lambda: [0, 0])
    for text in training:
        for i in range(len(text)):
            for context, prefix, one in path(text, i):
                for depth in range(6):
                    counts[context[:depth], prefix][one] += 1
    longer, weight = collections.defaultdict(float), {}
    for (context, prefix), (zeros, ones) in sorted(counts.items(), key=lambda x: -len(x[0][0])):
        own = both = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) < 5:
            below = longer[context, prefix]
            weight[context, prefix] = 1 / (1 + math.exp(min(below - own, 50)))
            both = np.logaddexp(own, below) - math.log(2)
        longer[context[:-1], prefix] += both if context else 0
    scores = []
    for text in texts:
        total = 0.0
        for i in range(len(text)):
            for context, prefix, one in path(text, i):
                chance = None
                for depth in range(5, -1, -1):
                    at = context[:depth], prefix
                    if at in counts:
                        own = (counts[at][1] + 0.5) / (sum(counts[at]) + 1)
                        chance = own if chance is None else weight[at] * own + (1 - weight[at]) * chance
                chance = 0.5 if chance is None else chance
                total += math.log10(max(chance if one else 1 - chance, 1e-9))
        scores.append(total)
    return scores


@pytest.mark.parametrize("frequent", [1 << 22, 300, 0])
def test_context_tree_keeps_every_decision(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(context_tree, "FREQUENT_STRINGS", frequent)
    monkeypatch.setattr(context_tree, "STEP_STRINGS", 100)
    data = {k: b" ".join((t or "").encode().lower().split()) + b"\n" for k, t in texts}
    expected = plain_context_tree([t for k, t in data.items() if k % 5 != 1], list(data.values()))
    rows = context_tree.scored(docs, docs.where("doc_id % 5 != 1"), others=docs.where("doc_id % 5 = 1")).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx(dict(zip(data, expected, strict=True)), rel=1e-5)


def test_context_tree_weighs_a_frequent_byte_in_parts(monkeypatch):
    monkeypatch.setattr(context_tree, "STEP_STRINGS", 10)
    text = np.sort(np.array([int.from_bytes(b" " + bytes([a, b]) + b"xyz") for a in range(97, 107) for b in range(97, 107)]))
    batches = [pa.record_batch({"string": x, "n": np.ones(10, np.int64), "uses": np.ones(10, np.int64)}) for x in np.split(text, 10)]
    strings = [b for b in context_tree._weighed(iter(batches)) if len(b) and b["string"][0].as_py() >= 0]
    assert max(map(len, strings)) <= 20 and sum(map(len, strings)) == 100


def test_pipeline_keeps_clean_documents_and_columns(spark, tmp_path, docs):
    own = docs.select("doc_id", "text", "lang", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    own.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = own
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == own.columns, name
    left = {r.doc_id for r in rows.collect()}
    assert set(range(13, 43)) <= left and not left & {1, 2, 5, 6, 7, 9}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left


def test_pipeline_keeps_different_texts_with_null_or_shared_ids(spark, tmp_path):
    own = [" ".join(words(500 + k, 80)) for k in range(6)]
    ids = [None, None, 7, 7, 8, 9]
    rows = [*zip(ids, own, strict=True), (None, own[4]), (3, own[5]), (7, own[2])]  # the last three are copies
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    expected = [*zip(ids[:5], own[:5], strict=True), (3, own[5])]
    assert collections.Counter((r.doc_id, r.text) for r in left.collect()) == collections.Counter(expected)
    left.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 0) for k in range(10)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("offset is not null").collect()
    assert collections.Counter(r.doc_id for r in packed) == collections.Counter(k for k, _ in expected)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (repeated_passages.without_repeats(none), jaccard_join.similar_rows(none), quality_rules.measured(none), slack_packing.packed(none, path), token_matrices.matrices(none, path), context_tree.scored(none, none)):
        assert result.count() == 0
