"""Tests for registry output tables, quarantine tables and registration from CSV sheets."""

import datetime as dt
from pathlib import Path

import pytest

from shelfmark import Catalog
from shelfmark.model import MEMBER_KEY
from shelfmark.operators.products import explode_product_links
from shelfmark.operators.registry import (
    attributes,
    datasets,
    payloads,
    products,
    reports,
)
from shelfmark.plans.browsing.jobs import expand_products
from shelfmark.plans.lineage import jobs as lineage_jobs
from shelfmark.plans.members.jobs import (
    delete_members,
    feed_member_formats,
    resolve_requested_members,
)
from shelfmark.sources.calls import read_sheet
from tests import odd_catalog
from tests.brute_force import members, rules
from tests.comparing import assert_same_rows, collect_sorted_rows

TODAY = dt.date(2025, 7, 1)


@pytest.fixture
def catalog(spark, odd_dir):
    return Catalog(spark, odd_dir)


@pytest.fixture
def sheet(spark, tmp_path):
    def load_sheet(*lines, **options):
        (tmp_path / "sheet.csv").write_text("\n".join(lines), encoding="utf-8")
        return read_sheet(spark, str(tmp_path / "sheet.csv"), "common", **options)

    return load_sheet


@pytest.mark.parametrize(
    ("entity", "register"),
    [("dataset", datasets.register_datasets), ("product", products.register_products)],
)
def test_registration_appends_created_rows_idempotently(catalog, entity, register):
    existing_df = catalog.table(f"{entity}s")
    calls_df = catalog.calls(entity, "create")
    sequence_col = f"{entity}_no"
    first_run = register(calls_df, existing_df, TODAY)
    created = (
        first_run.report.where("outcome = 'created'").orderBy("request_id").collect()
    )
    rows = first_run.table.select(existing_df.columns).orderBy(sequence_col).collect()
    assert rows[: -len(created)] == existing_df.orderBy(sequence_col).collect()
    assert [row[f"{entity}_id"] for row in rows[-len(created) :]] == [
        row[f"{entity}_id"] for row in created
    ]
    assert_same_rows(register(calls_df, first_run.table, TODAY).table, first_run.table)


def test_exported_products_can_be_registered_again(catalog):
    empty_df = catalog.table("products").limit(0)
    registered_df = products.register_products(
        catalog.calls("product", "create"), empty_df, TODAY
    ).table
    original_df = registered_df.where(
        "title != '' and description != '' and short_abstract != ''"
    )
    exported_df = payloads.to_payloads(
        original_df, ["product_no", "catalog_id"], payloads.PRODUCT_FIELD_MAPPING
    )
    calls_df = exported_df.selectExpr(
        "*", "product_no as request_id", "'create' as verb", "string(null) as entity_id"
    )
    round_trip_df = products.register_products(
        calls_df, empty_df, dt.date(2030, 1, 1)
    ).table
    assert (
        collect_sorted_rows(round_trip_df, *payloads.PRODUCT_FIELD_MAPPING)
        == collect_sorted_rows(original_df, *payloads.PRODUCT_FIELD_MAPPING)
        != []
    )


def test_attribute_upsert_is_idempotent(catalog):
    calls_df = catalog.calls("attribute", "create", "delete")
    datasets_df = catalog.table("datasets")
    upserted_df = attributes.upsert_attributes(
        calls_df, catalog.table("dataset_attributes"), datasets_df
    ).table
    assert upserted_df.select("attribute_no").distinct().count() == upserted_df.count()
    assert_same_rows(
        attributes.upsert_attributes(calls_df, upserted_df, datasets_df).table,
        upserted_df,
    )


@pytest.mark.parametrize(
    ("job", "reasons"),
    [
        (lineage_jobs.build_dataset_lineage, "incomplete_source incomplete_target"),
        (lineage_jobs.maintain_attribute_dependencies, "invalid_source invalid_target"),
        (lineage_jobs.maintain_attribute_terms, "invalid_attribute missing_term"),
        (
            lineage_jobs.set_catalog_attribute_lineage,
            "incomplete_source incomplete_target",
        ),
    ],
)
def test_rejected_calls_are_quarantined_once_with_reason(
    spark, odd_dir, output, job, reasons
):
    job(spark, odd_dir, output.folder)
    (folder,) = Path(output.path("quarantine")).iterdir()
    quarantine_df = output.quarantine(folder.name).latest()
    assert {row.reason for row in quarantine_df.collect()} >= set(reasons.split())
    assert quarantine_df.distinct().count() == quarantine_df.count()


def test_reports_empty_products_unmatched_calls_and_malformed_pages(
    spark, odd_dir, output
):
    tables = rules.Tables(odd_dir)
    nonempty_products = set(
        collect_sorted_rows(
            expand_products(spark, odd_dir, output.folder), "catalog_id", "product_id"
        )
    )
    empty_products = {
        (product.catalog_id, product.product_id) for product in tables.products
    } - nonempty_products
    assert_same_rows(
        output.table("empty_products").latest().drop("reason"), empty_products
    )
    resolved_ids = set(
        collect_sorted_rows(
            resolve_requested_members(spark, odd_dir, output.folder), "request_id"
        )
    )
    unmatched_ids = {plan[:1] for plan in members.plan_downloads(tables)} - resolved_ids
    assert_same_rows(
        output.table("unanswered_calls").latest().select("request_id"), unmatched_ids
    )
    feed_member_formats(spark, odd_dir, output.folder)
    malformed_pages = {
        (page.listing_id, page.page_no)
        for page in tables.change_pages
        if rules.parse_json_object(page.payload) is None
    }
    assert_same_rows(
        output.quarantine("change_pages").latest().select("listing_id", "page_no"),
        malformed_pages,
    )
    assert empty_products and unmatched_ids and malformed_pages


def test_delete_members_preserves_other_members_and_reports_unknown_members(
    spark, odd_dir, output, catalog
):
    remaining_keys = collect_sorted_rows(
        delete_members(spark, odd_dir, output.folder), *MEMBER_KEY
    )
    unknown_keys = collect_sorted_rows(
        output.table("unknown_members").latest(), *MEMBER_KEY
    )
    assert any(key[2] == "v11" for key in unknown_keys) and not set(unknown_keys) & set(
        remaining_keys
    )
    assert (
        collect_sorted_rows(delete_members(spark, odd_dir, output.folder), *MEMBER_KEY)
        == remaining_keys
    )
    for name in ("series_members", "series_rows", "distribution_files"):
        original_rows = catalog.table(name).collect()
        remaining_rows = [
            row for row in original_rows if rules.member(row) in remaining_keys
        ]
        assert_same_rows(
            Catalog(spark, odd_dir, write_to=output.folder).table(name), remaining_rows
        )
        assert len(remaining_rows) < len(original_rows)


def test_registers_datasets_and_products_from_sheet(catalog, sheet):
    header = "Identifier,Category,isRawData,Created Date"
    calls_df = sheet(
        header, 'fx  spot,"FX, Rates",FALSE,"May 6, 2024"', "fx_spot,,,", ",x,,"
    )
    result = datasets.register_datasets(calls_df, catalog.table("datasets"), TODAY)
    assert collect_sorted_rows(result.report, "request_id", "outcome") == [
        (1, "created"),
        (2, "exists"),
        (3, "invalid"),
    ]
    columns = [
        "title",
        "categories",
        "is_raw_data",
        "created_date",
        "modified_date",
        "container_type",
    ]
    assert collect_sorted_rows(
        result.table.where("dataset_id = 'fx_spot'"), *columns
    ) == [
        ("Fx Spot", ["FX", "Rates"], False, "2024-05-06", "2025-07-01", "Snapshot-Full")
    ]
    products_df = products.register_products(
        calls_df, catalog.table("products"), TODAY
    ).table
    assert collect_sorted_rows(
        products_df.where("product_id = 'fx_spot'"), "short_abstract", "regions"
    ) == [("Fx Spot", ["Global"])]


@pytest.mark.parametrize(
    "header", ["identifier,index,source", "attribute_id,attribute_index,source_name"]
)
def test_upserts_edited_attribute_sheet(spark, odd_dir, output, tmp_path, header):
    lines = [
        f"{header},data_type",
        "null,1,,",
        '007,2.0," a,""b""\r\nc ",types.LONG',
        "null,,,",
        ",3,,",
        "x,4,,int",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines), encoding="utf-8")
    catalog = Catalog(spark, odd_dir, write_to=output.folder)
    initial_count = catalog.table("dataset_attributes").count()
    report_df = catalog.load_attribute_sheets(str(tmp_path / "sheet.csv"), "BARE")
    outcomes = [row.outcome for row in report_df.orderBy("row_no").collect()]
    assert outcomes == ["replaced", *["stored"] * 2, *["invalid"] * 2]
    stored_rows = collect_sorted_rows(
        catalog.table("dataset_attributes", "BARE"),
        "attribute_id",
        "attribute_index",
        "source_name",
    )
    assert stored_rows == [("007", 2, 'a,"b"\r\nc'), ("null", -1, None)]
    assert catalog.table("dataset_attributes").count() == initial_count + 2
    rejection_reasons = collect_sorted_rows(
        output.quarantine("dataset_attributes").latest(), "reason"
    )
    assert rejection_reasons == [("missing_identifier",), ("unknown_type",)]


def test_loads_reports_with_nested_nodes_from_sheet(sheet):
    headers = [
        "Id,Report/Process Name,Report/Process Description,Frequency,Category,Sub Category,CDO Office",
        "Regulatory Designated,Report Type,ownerNode_name,ownerNode_type,publisherNode_name,publisherNode_type",
    ]
    rows = ["r1,T,D,F,C,S,B,Yes,Risk,o,App,p,App", "r2,T,,F,C,S,B,No,,o,,p,App"]
    result = reports.load_reports(sheet(",".join(headers), *rows, id_column="Id"))
    loaded_rows = collect_sorted_rows(
        result.table, "report_id", "regulatory_related", "risk_stripe", "owner_node"
    )
    assert loaded_rows == [("r1", True, "Risk", ("o", "App"))]
    assert collect_sorted_rows(result.rejected, "report_id", "missing_fields") == [
        ("r2", ["description", "owner_node"])
    ]
