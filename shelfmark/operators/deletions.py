"""Delete named members, or all members of a dataset, from the member listing and the data tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.frames import join_aggregate, union_all
from shelfmark.functions.json_values import ARRAY, NUMBER, STRING, text_of
from shelfmark.model import DATASET, MEMBER_KEY
from shelfmark.sources.fields import FieldType, elements, given, parse_payload_fields
from shelfmark.workspace import stage

# A single name or an array of names. Names are never split, because a member label may contain commas.
_NAME_LIST_TYPE = FieldType(
    STRING | NUMBER | ARRAY, lambda entry: F.transform(elements(entry), text_of)
)


class DeletionPlan(NamedTuple):
    """The deletion status of every member that exists or is named in a call."""

    members: DataFrame

    def kept(self) -> DataFrame:
        """Return the retained members with their listing status, row count and file count."""
        return self.members.where("not is_deleted").drop("is_deleted")

    def unknown(self) -> DataFrame:
        """Return the requested members that do not exist in any table."""
        missing = self.members.where(
            "not is_listed and row_count = 0 and file_count = 0"
        )
        return missing.select(*MEMBER_KEY, F.lit("unknown_member").alias("reason"))

    def deleted(self) -> DataFrame:
        """Return the keys of the existing members to delete."""
        return self.members.where(
            "is_deleted and (is_listed or row_count > 0 or file_count > 0)"
        ).select(MEMBER_KEY)


def plan_deletions(
    calls: DataFrame, members: DataFrame, rows: DataFrame, files: DataFrame
) -> DeletionPlan:
    """Resolve 'delete' calls, which specify ``series_members``, and 'delete_all' calls to individual members."""
    calls = calls.withColumnRenamed("parent_id", "dataset_id")
    delete_calls = parse_payload_fields(
        calls.where("verb = 'delete'"), {"series_members": _NAME_LIST_TYPE}
    )
    requested_members = delete_calls.withColumn(
        "member_id", F.explode(given("series_members"))
    ).dropna(subset=MEMBER_KEY)
    to_truncate = (
        calls.where("verb = 'delete_all'")
        .select(*DATASET, F.lit(True).alias("is_emptied"))
        .distinct()
    )

    tables = {
        "in_listing": members,
        "in_rows": rows,
        "in_files": files,
        "in_calls": requested_members,
    }
    member_refs = union_all(
        table.select(*MEMBER_KEY, F.lit(True).alias(flag))
        for flag, table in tables.items()
    )
    stats = member_refs.groupBy(MEMBER_KEY).agg(
        (F.count("in_listing") > 0).alias("is_listed"),
        F.count("in_rows").alias("row_count"),
        F.count("in_files").alias("file_count"),
        (F.count("in_calls") > 0).alias("is_named"),
    )
    plan = join_aggregate(stats, to_truncate, DATASET).withColumn(
        "is_deleted", F.expr("is_named or is_emptied is not null")
    )
    return DeletionPlan(stage(plan.drop("is_named", "is_emptied")))
