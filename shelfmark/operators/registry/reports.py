"""Load and maintain an inventory of reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import matching_condition_names
from shelfmark.functions.text import is_empty, parse_yes_no
from shelfmark.model import OperatorResult
from shelfmark.operators.registry import changes
from shelfmark.sources.fields import (
    YES_NO,
    DOCUMENT,
    TEXT,
    CLEAN_TEXT,
    given,
    parse_payload_fields,
    unreadable,
)
from shelfmark.workspace import materialize

_TEXT_FIELDS = {
    **dict.fromkeys(
        ["title", "description", "business_domain", "lob", "sub_lob"], CLEAN_TEXT
    ),
    **dict.fromkeys(
        [
            "frequency",
            "category",
            "sub_category",
            "region",
            "risk_area",
            "risk_stripe",
            "sap_code",
        ],
        TEXT,
    ),
    **dict.fromkeys(
        ["tier_designation", "country_of_reporting_obligation", "primary_regulator"],
        TEXT,
    ),
    "source_system": DOCUMENT,
}
_YES_NO_FIELDS = ["regulatory_related", "mnpi_indicator", "is_bcbs239_program"]
_NODE_FIELDS = {
    "owner_node": ["name", "type"],
    "publisher_node": ["name", "type", "identifier"],
}
_REQUIRED_FIELDS = [
    "title",
    "description",
    "frequency",
    "category",
    "sub_category",
    "business_domain",
    "regulatory_related",
]
_FIELDS = {
    **_TEXT_FIELDS,
    **dict.fromkeys(_YES_NO_FIELDS, YES_NO),
    **{
        f"{node}_{part}": TEXT for node, parts in _NODE_FIELDS.items() for part in parts
    },
}


def _node(name: str) -> Column:
    parts = {part: given(f"{name}_{part}") for part in _NODE_FIELDS[name]}
    node = F.struct(*(value.alias(part) for part, value in parts.items()))
    return F.when(F.coalesce(*parts.values()).isNotNull(), node)


def _build_report_rows(requests: DataFrame) -> DataFrame:
    """Build report change rows. Yes/no fields stay strings because an unrecognized value still counts as present."""
    missing_fields = matching_condition_names(
        **{name: is_empty(given(name)) for name in _REQUIRED_FIELDS},
        **{
            node: is_empty(given(f"{node}_name")) | is_empty(given(f"{node}_type"))
            for node in _NODE_FIELDS
        },
    )
    columns = {
        "report_id": F.col("entity_id"),
        **{name: given(name) for name in [*_TEXT_FIELDS, *_YES_NO_FIELDS]},
        **{name: _node(name) for name in _NODE_FIELDS},
        "missing_fields": missing_fields,
    }
    reason = unreadable().when(
        F.col("verb") == "create", changes.missing(F.col("missing_fields"))
    )
    return changes.to_change_rows(
        parse_payload_fields(requests, _FIELDS), columns, reason
    )


def _parse_yes_no_columns(reports: DataFrame) -> DataFrame:
    return reports.withColumns({name: parse_yes_no(name) for name in _YES_NO_FIELDS})


def load_reports(
    requests: DataFrame, existing: DataFrame | None = None
) -> changes.RegistrationResult:
    """Parse spreadsheet rows into reports with nested nodes and upsert those with no ``missing_fields``."""
    report = materialize(_parse_yes_no_columns(_build_report_rows(requests)))
    table = changes.upsert_entities(
        existing, report.drop("missing_fields"), "report_id"
    )
    return changes.RegistrationResult(
        report, table, changes.rejected(report, ["report_id", "missing_fields"])
    )


def apply_report_changes(requests: DataFrame) -> OperatorResult:
    """Replay 'create', 'update' (all fields), 'patch' (non-null fields) and 'delete'. The title is immutable."""
    verb = F.col("verb")
    is_full_write = verb.isin("create", "update")
    write_conditions = {
        name: is_full_write | F.col(name).isNotNull()
        for name in [*_TEXT_FIELDS, *_YES_NO_FIELDS, *_NODE_FIELDS]
    }
    reports, rejected = changes.replay_changes(
        _build_report_rows(requests),
        "report_id",
        write_conditions | {"title": verb == "create"},
    )
    return OperatorResult(_parse_yes_no_columns(reports), rejected)
