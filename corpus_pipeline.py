"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves the document columns. ``run`` persists each result to the cluster's shared storage before the next stage
reads it, so losing an executor only requires rerunning that executor's tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import bpe, mixing, quality, simhash
from shelfmark.llm.bpe_vocabulary import load_vocabulary
from shelfmark.llm.jobs import SOURCE_WEIGHTS, read_table
from shelfmark.llm.quality_views import extract_features
from shelfmark.llm.repetition import judge_repetition
from shelfmark.workspace import stage

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier. Keep all documents if there are no labels."""
    labels = read_table(spark, data_dir, "labels")

    def score_documents(df: DataFrame) -> DataFrame:
        features = extract_features(df)
        return quality.score_quality(features, quality.co_train(features, labels))

    return _filter_kept(score_documents, docs)


def drop_repetitive_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are repetitive or too short, including those with null or empty text."""
    return _filter_kept(judge_repetition, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest doc_id in each group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source, including null, reaches its target share of the word count."""
    sampling_inputs = stage(
        mixing.with_size_and_draw(docs).select("source", "size", "draw")
    )
    return mixing.mix_documents(docs, mixing.plan_mix(sampling_inputs, SOURCE_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each document and flag whether its tokens decode to the original text. Null text yields no tokens."""
    return bpe.round_trip(docs, load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", drop_repetitive_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs


def _filter_kept(
    operator: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> DataFrame:
    """Return rows that ``operator`` flags as ``kept``. Temporarily rename extra columns so it cannot overwrite them."""
    renamed = docs.toDF(
        *(
            name if name in _DOCUMENT_COLUMNS else f"extra_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    return operator(renamed).where("kept").select(renamed.columns).toDF(*docs.columns)
