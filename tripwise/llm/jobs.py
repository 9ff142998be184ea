"""Runs of the text operators over the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm import (
    bpe,
    clusters,
    decontaminate,
    jaccard_join,
    language,
    lines,
    negatives,
    ppm,
    quality,
    repeats,
    secrets,
    token_files,
)
from tripwise.sources.scratch import shared_folder

VOCABULARY = "word_bpe_49k.json"

# Marks the end of a document in the token files.
END_ID = 1


def tokenizer_file() -> str:
    """The vocabulary file in the folder that the setting TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    path = tokenizer_file()
    encoded = bpe.encode(documents(spark, tables_dir).select("doc_id", "text"), path)
    return bpe.decode(encoded.drop("text"), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids as token files; where each begins, its length and checksum."""
    path = shared_folder(spark, "token-files")
    token_files.write(documents(spark, tables_dir), tokenizer_file(), path, END_ID)
    rows = token_files.with_checksum(token_files.read(spark, path))
    return rows.select("doc_id", "start", "n_tokens", "ids_crc32")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document; counts of the general kinds and all spans."""
    found = secrets.find(documents(spark, tables_dir).select("doc_id", "text"))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    return found.selectExpr(
        "doc_id",
        *[f"cast(size(filter(secret_spans, x -> x.kind = '{k}')) as bigint) as n_{k}" for k in ("assign", "access", "hex")],
        f"sha2({listed("filter(secret_spans, x -> x.kind in ('assign', 'access', 'hex'))")}, 256) as base_sha256",
        f"{listed('secret_spans')} as spans",
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return quality.judge(documents(spark, tables_dir))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model of three quarters of them."""
    docs = documents(spark, tables_dir).withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 4 = 2"))
    model = language.train(docs.filter("not held_out"))
    return language.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the score of the passage."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.find(documents(spark, tables_dir), benchmark)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_join.groups(documents(spark, tables_dir), n=4, percent=85)


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    scores = ppm.score(documents(spark, tables_dir), f"not ({held_out})")
    return scores.selectExpr("doc_id", f"{held_out} as held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold."""
    return repeats.find(documents(spark, tables_dir))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that several documents hold; line counts and a digest of what stays."""
    kept = lines.drop_repeated(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's cluster, with the inertia of the cluster and of all, and a digest of the centroid."""
    found = clusters.find(embeddings(spark, tables_dir).selectExpr("vec_id as id", "embedding as vector"))
    digests = [(i, ",".join(map(str, c))) for i, c in enumerate(found.centroids)]
    sums = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(1))))
    about = sums.join(spark.createDataFrame(digests, "cluster int, digits string"), "cluster")
    # One row for each centroid.
    return found.assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("digits", 256).alias("centroid_sha256")
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding, by id."""
    return negatives.mine(vectors.selectExpr("vec_id as id", "label", "embedding as vector"), "id % 100 = 0")
