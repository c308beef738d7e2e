"""Build a tokenized training mix from raw documents.

Each stage takes the session, the previous stage's output, and the corpus table directory. Its
output is checkpointed as Parquet in shared storage, so executor loss never reruns earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import mixing, pieces, quality, queries, secret_scan, simhash
from tracklake.llm.frames import word_count
from tracklake.scratch import IterationState


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels.

    Null text is scored as empty text, and duplicate rows get the same score. All documents are
    kept unless their labels include both classes.
    """
    labels = queries.read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    return quality.filter_by_quality(docs, labels)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per SimHash group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, **queries.SIMHASH_SETTINGS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` (null for null text). No rows are dropped."""
    redacted_df = secret_scan.redact(
        docs, queries.get_secret_classifier(spark), path="source"
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, word_count("text"), max_epochs=queries.MAX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, verified by decoding. Null text yields null IDs."""
    return pieces.tokenize(docs, queries.load_piece_model()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. An empty table produces an empty mix."""
    docs = queries.read_documents(spark, sf_dir)
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs
