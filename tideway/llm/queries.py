"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder and returns one result for the
whole table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm import chat_format, embedding_dedup, merkle, mixing, neighbours, ngram_join, secret_scan, sharding, suffix_dedup, toxicity, url_filter, whitening
from tideway.sources.tables import read_table

#: Weights of the sources, in their order, again and again.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Verdicts for hosts and paths that were settled by hand.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
SHARDS = 64


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    labelled = docs.join(labels, "doc_id").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled), into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = secret_scan.train_markov(secret_scan.markov_samples(docs))
    found = secret_scan.scan_secrets(docs, model).select("doc_id", "secrets")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *[count(kind) for kind, *_ in secret_scan.PATTERNS],
                        F.sha2(secret_scan.write_spans(base), 256).alias("base_sha256"),
                        secret_scan.write_spans(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """What the formatted tokens of each conversation say when they are read back."""
    return chat_format.read_back(chat_format.format_turns(turns))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page's address; pages of low-quality documents count as bad."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") == 0).cast("int").alias("bad"))
    return url_filter.judge_urls(pages, labels, URL_RULES)


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all vectors of each label."""
    return embedding_dedup.link_embeddings(read_table(spark, tables_dir, "embeddings"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return sharding.place_on_shards(docs, ["doc_id"], SHARDS)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word runs."""
    return ngram_join.link_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and proof of every document under one root, tried on copies of which every third is in lower case."""
    docs = read_table(spark, tables_dir, "documents")

    def leaf(text: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(changed, leaf(lower)).alias("seen"))
    folded = merkle.fold_proof(F.coalesce("row.seen", "row.leaf"), F.col("proof"))
    return merkle.prove_rows(leaves, "lang", "doc_id", "leaf").select(
        "row.doc_id", "row.leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sound vector along the eight leading components of all of them.

    Entries are counted in steps of 1/1024.  ``deviation`` is null where it
    does not fit into 64 bits.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding").filter(
        F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    steps = F.transform("embedding", lambda c: F.floor(F.lit(1024) * c.cast("double")) + 100000)
    vectors = vectors.select("vec_id", steps.alias("vector"))
    fit = whitening.fit_whitening(vectors)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, fit.explained.tolist()))
    return whitening.whiten_rows(vectors, fit).select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    return neighbours.find_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
