"""Copy dataset and product definitions from one catalog to another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.registry import changes
from shelfmark.sources.fields import TEXT, given, parse_payload_fields


def copy_entities(
    calls: DataFrame, existing: DataFrame, id_col: str, sequence_col: str
) -> changes.RegistrationResult:
    """Copy each call's source entity to the catalog ``catalog_to`` without overwriting existing entities.

    The report holds the copy's columns and the ``outcome``: 'copied', 'exists', 'not_found' or 'invalid'.
    """
    key = ["catalog_id", id_col]
    parsed = parse_payload_fields(calls, {"catalog_to": TEXT}).select(
        "request_id",
        "verb",
        "payload",
        "catalog_id",
        F.col("entity_id").alias(id_col),
        given("catalog_to"),
    )
    reason = F.when(F.col("catalog_to").isNull(), "invalid").when(
        F.col(sequence_col).isNull(), "not_found"
    )
    copies = parsed.join(existing, key, "left").withColumns(
        {"reason": reason, "catalog_id": F.col("catalog_to")}
    )
    report, table, rejected = changes.register(
        copies.drop("catalog_to"), key, existing, sequence_col
    )
    outcome = F.coalesce(
        "reason", F.when(F.col("outcome") == "created", "copied"), "outcome"
    )
    return changes.RegistrationResult(
        report.withColumn("outcome", outcome), table, rejected
    )
