"""Small test corpora. All prose, low-quality text and pages are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark.plans import get_job_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "aa": ["th", "ing", "er", "ou", "sh", "ea", "nd", "ly", "wh", "st", "an", "ed"],
    "bb": ["sch", "ung", "keit", "ü", "ver", "tz", "pf", "ein", "ach", "ß", "ge", "ö"],
    "cc": ["ción", "ña", "ll", "rr", "ue", "ado", "ez", "que", "ja", "mi", "os", "í"],
    "dd": ["жи", "ст", "ов", "ка", "при", "ло", "ны", "ть", "ре", "зд", "му", "ща"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "12 + 34",
    "a\x00b\xa0c d\x1ce",
    "😀 中文 İß",
    "\n\nx\n\nx\n",
]

_ARROW_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}


def prose(seed, n_words=120, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def make_low_quality_text(seed):
    words = prose(seed).split()
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def create_documents_df(spark, texts):
    return spark.createDataFrame(
        [document(*id_and_text) for id_and_text in enumerate(texts)], DOCUMENTS_SCHEMA
    ).coalesce(2)


def write_corpus(folder, **tables):
    """Write the corpus tables as Parquet files. Tables that are not supplied are written empty."""
    for name, columns in _ARROW_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def run_reference_sql(job, folder):
    with duckdb.connect() as connection:
        for name in _ARROW_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(get_job_sql(job)).fetchall()
