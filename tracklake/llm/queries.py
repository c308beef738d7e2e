"""Corpus operators configured with production settings, run on a directory of Parquet tables.

| table        | columns                                   |
|--------------|-------------------------------------------|
| `documents`  | doc_id, text, lang, source, n_chars       |
| `labels`     | doc_id, quality (1 good, 0 bad)           |
| `embeddings` | vec_id, embedding                         |
| `pages`      | page_id, url, html                        |
"""

import os
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import (
    embeddings,
    mixing,
    pieces,
    quality,
    secret_scan,
    simhash,
    topk,
)
from tracklake.llm.forest import Forest
from tracklake.llm.frames import word_count
from tracklake.llm.repeats import remove_repeats
from tracklake.llm.secret_examples import generate_training_findings
from tracklake.llm.wrappers import extract_text
from tracklake.scratch import materialize
from tracklake.sources.export import Export

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Export(spark, data_dir).read(name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few row groups to use all cores."""
    export = Export(spark, data_dir)
    return export.spread("documents", export.read("documents"), "doc_id")


def load_piece_model(tokenizer_dir: str | None = None) -> pieces.PieceModel:
    """Load the production tokenizer model from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    if not (model_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return pieces.load_model(Path(model_dir, PIECE_MODEL_FILE))


@lru_cache(maxsize=1)
def get_secret_classifier(spark: SparkSession) -> Forest:
    """Train a random forest on synthetic findings. Cached per session, as it reads no tables."""
    return secret_scan.fit_filter(generate_training_findings(spark))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pieces.tokenize(docs, load_piece_model()).drop("text")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", topk.quantize("embedding", 64))
    return topk.top_k(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.near_duplicates(
        read_documents(spark, data_dir), **SIMHASH_SETTINGS
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text, using ``source`` as the path."""
    scanned = secret_scan.scan(
        read_documents(spark, data_dir), get_secret_classifier(spark), path="source"
    )
    return scanned.selectExpr(
        "doc_id", "n_candidates", "size(secrets) AS n_secrets", "secrets", "redacted"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        doc_sizes, weights, F.col("size"), max_epochs=MAX_EPOCHS
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return embeddings.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    is_held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "quality")
    )
    _, scored = quality.fit_classifier(read_documents(spark, data_dir), train_labels)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document statistics and checksums."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, 200).selectExpr(
        "doc_id",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) + length(kept) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
