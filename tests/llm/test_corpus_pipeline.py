"""The pipeline's stages on small made-up tables, odd rows and clashing column names included."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from velotab.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, tokens string, secret_spans string, document int"
PLAIN = "The {} walked along the river and told a story about {} and the old {} by the mill.\nIt was a quiet day."
LOUD = "BUY {} NOW!!! $$$ ### {} !!! @@@ {}\n%%% !!! *** CLICK HERE!!!"
#: A made-up credential.
SECRET = "password = hunter2hunter2"


def _rows():
    rng = np.random.default_rng(5)
    words = lambda: ["".join(map(chr, rng.integers(97, 123, 7))) for _ in range(3)]
    texts = [(LOUD if k % 4 == 0 else PLAIN).format(*words()) for k in range(200)]
    texts += [texts[1], texts[2] + " " + SECRET, None, "", "x " * 50_000]
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 2}", None if k % 5 == 0 else "en", len(t or ""), f"t{k}", "kept", k) for k, t in enumerate(texts)]
    return [*rows, (None, texts[3], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_act_and_keep_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = {r.doc_id for r in stages["quality"](spark, docs, folder).collect()}
    assert {k for k in range(200) if k % 4} <= good and not good & {k for k in range(200) if k % 4 == 0}
    single = [r.doc_id for r in stages["near_copies"](spark, docs, folder).collect()]
    assert 1 in single and 200 not in single and None in single and len([k for k in (202, 203) if k in single]) == 1
    masked = stages["secrets"](spark, docs, folder)
    assert masked.columns == docs.columns
    for old, new in zip(docs.orderBy("document", "text").collect(), masked.orderBy("document", "text").collect()):
        assert (new.doc_id, new.tokens, new.secret_spans, new.document) == (old.doc_id, old.tokens, old.secret_spans, old.document)
        assert new.text == (old.text.replace(SECRET, "[SECRET]") if old.text else old.text) and new.n_chars == (None if new.text is None else len(new.text))
    mixed = stages["mixture"](spark, docs, folder)
    copies = {r.document: r.copies for r in mixing.mix_documents(spark, docs).collect()}
    assert mixed.columns == docs.columns and mixed.subtract(docs).count() == 0 and 0 < mixed.distinct().count() < docs.count()
    assert Counter(r.document for r in mixed.collect()) == Counter(copies) and max(copies.values()) > 1


def test_copies_of_a_repeated_document_share_no_sequence(spark, folder, scratch):
    """The mixture repeats documents of rare sources; packing keeps their copies apart."""
    text = "A tale of {} that goes on for some time and names {} and {} on its way to the end. "
    rows = [(k, "".join(text.format(k, k * 7, k * 11) for _ in range(1 + k % 9)), "rare" if k % 20 == 0 else "common", "en", 0, None, None, k) for k in range(3000)]
    stages = dict(corpus_pipeline.STAGES)
    stages["mixture"](spark, spark.createDataFrame(rows, SCHEMA), folder).write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    assert mixed.groupBy("doc_id").count().where("count > 1").count() > 50
    packed = stages["packing"](spark, mixed, folder)
    assert packed.groupBy("sequence_id", "doc_id").count().where("count > 1").count() == 0


def test_pipeline_runs_on_odd_and_on_empty_tables(spark, folder, scratch):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0
    for table in os.listdir(folder):
        spark.read.parquet(f"{folder}/{table}").limit(0).write.parquet(f"{scratch}/{table}")
    assert corpus_pipeline.run(spark, scratch).count() == 0
