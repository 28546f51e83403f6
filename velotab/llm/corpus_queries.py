"""The corpus operators over the stored tables, each as a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.llm import byte_pairs, mixing, packing, passages, quality, secret_scan, simhash, token_shards, vector_copies, vector_search
from velotab.sources.tables import read_table
from velotab.sources.workspace import new_work_folder

_HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(f"not ({_HELD_OUT})")
    model = quality.train_quality_model(docs, labels)
    scored = docs.select("doc_id", F.expr(_HELD_OUT).alias("held_out"), quality.quality_column(model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= quality.THRESHOLD, 1).otherwise(0))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    groups = simhash.simhash_groups(spark, read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(spark, read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential in every document: counts per fixed pattern and the spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_random_string_model(secret_scan.labelled_samples(spark, docs))
    found = secret_scan.find_secrets(docs.select("doc_id", "text"), model)
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secret_spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    digest = F.sha2(secret_scan.described(base).cast("binary"), 256)
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest.alias("base_sha256"), secret_scan.described(F.col("secret_spans")).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate and number of copies of every document under flattened source, language and topic shares."""
    mixed = mixing.mix_documents(spark, read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "rate", "copies", "sampled")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    cut = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_shards_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and token digest, read back from newly written token shards."""
    folder = new_work_folder(spark, "token-shards")
    token_shards.write_token_shards(spark, read_table(spark, data_dir, "documents"), folder)
    back = token_shards.read_token_shards(spark, folder)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-copy group of every embedding."""
    return vector_copies.vector_groups(spark, read_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, on a grid of 1/256."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").where(F.forall("embedding", finite)).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = vector_search.top_k(spark, vectors, "pmod(id, 50) = 0")
    return found.select("query_id", "rank", F.col("found_id").alias("vec_id"), "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair token ids, and of the bytes that decoding them gives."""
    encoded = byte_pairs.encode_documents(spark, read_table(spark, data_dir, "documents"))
    decoded = byte_pairs.decode_documents(spark, encoded)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
