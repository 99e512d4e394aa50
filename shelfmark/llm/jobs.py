"""Jobs that run each operator on a full table in a corpus directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding). A job's companion .sql file defines its expected result in DuckDB.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import bpe, language, mixing, pivot_search, quality, simhash, warc
from shelfmark.llm.bpe_vocabulary import load_vocabulary
from shelfmark.llm.html_templates import infer_templates
from shelfmark.llm.html_text import extract_text
from shelfmark.llm.licenses import scan_licenses
from shelfmark.llm.quality_views import extract_features
from shelfmark.llm.repetition import judge_repetition
from shelfmark.sinks.tables import Output
from shelfmark.workspace import stage

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out 25% of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    predictions = language.identify_languages(
        docs.drop("lang"), language.train_language_model(docs.where("not held_out"))
    )
    return predictions.drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and classify how permissive they are."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs).select(
        "doc_id", "licenses", "license_category", "sentence_ids"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with classifiers co-trained on the labelled documents."""
    features = stage(
        extract_features(read_table(spark, data_dir, "documents")).select(
            "doc_id", "content_view", "page_view"
        )
    )
    scored = quality.score_quality(
        features, quality.co_train(features, read_table(spark, data_dir, "labels"))
    )
    return scored.select("doc_id", "kept", "score", "content_score", "page_score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum doc_id in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_path)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, read them back and return each page's record metadata."""
    archive_dir = Output(spark, output_dir).new_path("archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filter."""
    metrics = judge_repetition(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    detail_columns = ["failed_rules", "dup_line_coverage", "dup_ngram_coverage"]
    return metrics.select(
        "doc_id", *count_columns, "base_failed", "kept", *detail_columns
    )


def top_inner_products(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings by quantized inner product for each vec_id divisible by ``query_every``."""
    table = pivot_search.build_pivot_table(
        pivot_search.quantize(read_table(spark, data_dir, "embeddings"))
    )
    return pivot_search.search_top_k(table, F.col("vec_id") % query_every == 0, k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text using the template inferred for its host."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, infer_templates(pages))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str | None, float] | Sequence[float] = SOURCE_WEIGHTS,
) -> DataFrame:
    """Compute how many times to sample each document so that the source mix matches the target weights."""
    docs = read_table(spark, data_dir, "documents")
    sampling_inputs = stage(
        mixing.with_size_and_draw(docs).select("doc_id", "source", "size", "draw")
    )
    mixed = mixing.with_copy_counts(
        sampling_inputs, mixing.plan_mix(sampling_inputs, weights)
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )
