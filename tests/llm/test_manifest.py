"""Merkle manifests against a plain tree, on small documents made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from trailboard.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some leaves, and each leaf's siblings before and after it, level by level."""
    level, paths = [(leaf, [k]) for k, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        above = []
        for a in range(0, len(level), 16):
            run = level[a : a + 16]
            for k, (_, own) in enumerate(run):
                for leaf in own:
                    paths[leaf].append(("".join(x for x, _ in run[:k]), "".join(x for x, _ in run[k + 1 :])))
            above.append((sha(*(x for x, _ in run)), sum((own for _, own in run), [])))
        level = above
    return level[0][0], paths


@pytest.mark.parametrize("sizes", [{None: 1, "": 17, "a": 300, "Z": 16, "ä": 2}, {"only": 40}, {"one": 1}, {str(k): 1 for k in range(20)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(source, k if k else None, f"text {k}") for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string").withColumns({"place": F.lit(0), "tree": F.lit("x"), "digest": F.lit(None).cast("string")})
    leaves = docs.repartition(7).withColumn("leaf", manifest.digest(F.col("doc_id"), F.col("text")))
    got = {(r.source, r.doc_id): r for r in manifest.proofs(leaves).withColumn("proof", manifest.proof_digest(F.col("path"))).collect()}
    assert len(got) == len(rows)
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain([sha("-" if k == 0 else f"{len(str(k))}:{k}", f"{len(f'text {k}')}:text {k}") for k in range(sizes[s])]) for s in sources}
    root, upper = plain([trees[s][0] for s in sources])
    for s, above in zip(sources, upper, strict=True):
        for k, path in enumerate(trees[s][1]):
            row = got[s, k or None]
            assert (row.root, row.subroot, [tuple(x) for x in row.path]) == (root, trees[s][0], path + above)
            assert row.proof == sha(*(a + b for a, b in path + above))


def test_changed_copies_are_found(spark, tmp_path):
    # Copies of 6, 12 and 29 are changed; one of them has no capitals and one is null.
    texts = {6: "Capital", 12: "none here, É stays", 29: None, 5: "Capital", 7: ""}
    rows = [(k, "s", None, 3, t) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert got[5].leaf == sha("1:5", "1:s", "-", "1:3", "7:Capital") and got[7].leaf == sha("1:7", "1:s", "-", "1:3", "0:")
    assert [k for k, r in got.items() if not r.verified] == [6]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([("s", 1, "a")] * 20, "source string, doc_id long, leaf string")
    assert manifest.proofs(docs).select("root").distinct().count() == 1 and manifest.proofs(docs).count() == 20
    assert manifest.proofs(docs.limit(0)).count() == 0
