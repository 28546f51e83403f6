"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, with the previous stage's stored
result as ``docs``, and works on all of it. ``sf_dir`` holds the other tables.
Null and empty texts pass every stage as empty documents, columns that a stage does
not name keep their values whatever they are called, and an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.llm import mixing, packing, quality, secret_scan, simhash
from velotab.sources.tables import read_table
from velotab.sources.workspace import new_work_folder


def _whole_row() -> Column:
    """All columns as one, out of the way of those that an operator adds."""
    return F.struct("*").alias("document")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; without labels of both kinds all stay."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_column(model) >= quality.THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-copy group.

    Rows that share an id are one document and stay together; rows without an id stay.
    """
    groups = simhash.simhash_groups(spark, docs)
    first = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return first.select(docs.columns).unionByName(docs.where("doc_id is null"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask; every document stays."""
    model = secret_scan.fit_random_string_model(secret_scan.labelled_samples(spark, docs))
    masked = secret_scan.find_secrets(docs.select("text", _whole_row()), model)
    changed = F.col("document").withField("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("masked_text").cast("long"))
    return masked.select(changed.alias("document")).select("document.*")


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards flattened source, language and topic shares; rare ones are repeated."""
    rows = docs.select("doc_id", "text", "source", "lang", _whole_row())
    mixed = mixing.mix_documents(spark, rows)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", mask_credentials),
    ("mixture", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
