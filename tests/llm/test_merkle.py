"""Digests and proofs of small made-up tables against a plain version of the tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from velotab.llm import merkle

SIZES = {None: 3, "": 1, "a": 16, "b": 17, "Ä": 300, "c": 2}


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """The root, and the siblings left and right of each leaf's way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = k - k % 16
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 16])))
        at = [k // 16 for k in at]
        nodes = [_digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("block_levels", [1, 2, 3])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "_BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 16**block_levels)
    rows, number = [], 0
    for source, size in SIZES.items():
        for _ in range(size):
            number += 1
            rows.append((number * 7 % 1000, source, None if number % 5 == 0 else f"é text {number}", "clash"))
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, path string").repartition(3)
    proved = merkle.prove_rows(spark, docs.withColumn("leaf", merkle.leaf_digest(*map(F.col, ("doc_id", "source", "text")))))
    trees = {}
    for source in SIZES:
        own = sorted(r for r in rows if r[1] == source)
        trees[source] = ([r[0] for r in own], *_tree([_leaf(r[:3]) for r in own]))
    order = sorted(SIZES, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = _tree([trees[s][1] for s in order])
    want = {i: (trees[s][1], root, path + above) for s, above in zip(order, upper) for i, path in zip(trees[s][0], trees[s][2])}
    assert {r.doc_id: (r.subroot, r.root, [tuple(step) for step in r.path]) for r in proved.collect()} == want
    checked = proved.select(merkle.folded_root(F.col("leaf"), F.col("path")).alias("right"), merkle.folded_root(F.sha2("leaf", 256), F.col("path")).alias("wrong"), "root")
    assert checked.where("right = root and wrong <> root").count() == len(rows)
    published = {r.source: (r.n_rows, r.subroot, r.root) for r in merkle.manifest(proved).collect()}
    assert published == {s: (n, trees[s][1], root) for s, n in SIZES.items()}


def test_odd_tables(spark):
    """Repeated and missing ids count as rows of their own; a lone row is its own root."""
    schema = "doc_id bigint, source string, leaf string"
    twice = [(1, "s", _digest("x")), (1, "s", _digest("x")), (None, "s", _digest("y"))]
    proved = merkle.prove_rows(spark, spark.createDataFrame(twice, schema)).collect()
    assert len(proved) == 3 and {r.root for r in proved} == {_digest(_digest("y") + _digest("x") * 2)}
    lone = merkle.prove_rows(spark, spark.createDataFrame(twice[:1], schema)).collect()[0]
    assert lone.root == lone.subroot == lone.leaf and lone.path == []
    assert merkle.prove_rows(spark, spark.createDataFrame([], schema)).count() == 0
