"""Render prompt templates with questions and their retrieved passages."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.vectors.bulk import DOCUMENT_KEY

_INSTRUCTION = "Given the following information, answer the question."

# Built-in templates keyed by (package, task), with {context} and {question} placeholders.
DEFAULT_TEMPLATES = {
    ("langchain", "RAG"): _INSTRUCTION + "\n\n{context}\n\nQuestion: {question}",
    ("haystack", "RAG"): _INSTRUCTION
    + "\n\nContext:\n{context}\n\nQuestion: {question}\nAnswer:",
}


class PromptTemplates(dict[tuple[str, str], str]):
    """Template registry keyed by (package, task) and initialised with the defaults. Modify it like any dict."""

    def __init__(self) -> None:
        super().__init__(DEFAULT_TEMPLATES)

    def tasks_by_package(self) -> dict[str, list[str]]:
        """Return the tasks that have a template, grouped by package."""
        tasks: dict[str, list[str]] = {}
        for package, task in sorted(self):
            tasks.setdefault(package, []).append(task)
        return tasks


def assemble_prompts(
    questions: DataFrame,
    hits: DataFrame,
    documents: DataFrame,
    package: str = "langchain",
    task: str = "RAG",
    templates: PromptTemplates | None = None,
) -> DataFrame:
    """Build a prompt for each (request_id, question), using the content of its hits in rank order as the context.

    Placeholders are substituted in a single pass, so braces inside questions and passages are never expanded.
    """
    template = (DEFAULT_TEMPLATES if templates is None else templates)[package, task]
    contents = hits.join(
        documents.select(*DOCUMENT_KEY, "content").dropna(subset="content"),
        DOCUMENT_KEY,
    )
    ranked_passages = F.sort_array(F.collect_list(F.struct("hit_rank", "content")))[
        "content"
    ]
    retrieved = questions.join(
        contents.groupBy("request_id").agg(ranked_passages.alias("passages")),
        "request_id",
        "left",
    )

    passages = F.coalesce("passages", F.array())
    substitutions = {
        "{context}": F.array_join(passages, "\n\n"),
        "{question}": F.col("question"),
    }
    segments = re.split("(" + "|".join(map(re.escape, substitutions)) + ")", template)
    prompt = F.concat(
        *(
            substitutions[segment] if segment in substitutions else F.lit(segment)
            for segment in segments
        )
    )
    return retrieved.select(
        "request_id", F.size(passages).alias("passage_count"), prompt.alias("prompt")
    )
