"""Tests for catalog listing, search and lookup by identifier."""

import json

import pytest

from shelfmark import Catalog
from tests import odd_catalog
from tests.comparing import collect_sorted_rows
from tests.odd_catalog import make_distribution_file


def node(dataset_id):
    return {"entity_id": dataset_id, "data_space": "common"}


def mention(dataset_id, *file_formats):
    return {
        "key": dataset_id,
        "distributions": [
            {"values": [""] * 6 + [file_format]} for file_format in file_formats
        ],
    }


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    feed = json.dumps(
        {"datasets": [mention("FX", "csv", "csv"), mention("FX_SPOT", "csv", "json")]}
    )
    link = {"link_kind": "dataset", "verb": "link", "target_node": node("FX")}
    tables = {
        "datasets": [
            {
                "dataset_no": 1,
                "dataset_id": "FX_SPOT",
                "title": "Spot",
                "status": "Available",
            },
            {
                "dataset_no": 2,
                "dataset_id": "RATES",
                "description": "implied by fx",
                "status": "Restricted",
            },
            {"dataset_no": 3, "dataset_id": "FX", "status": "Subscribed"},
            {"dataset_no": 4, "dataset_id": "FX_ELSEWHERE", "catalog_id": "other"},
        ],
        "products": [
            {"product_no": 1, "product_id": "MACRO", "dataset_ids": ["rates"]},
            {
                "product_no": 2,
                "product_id": "TRADING",
                "description": "Macro desks",
                "dataset_ids": ["fx"],
            },
        ],
        "dataset_attributes": [
            {
                "attribute_no": 1,
                "dataset_id": "FX",
                "attribute_id": "second",
                "attribute_index": 7,
            },
            {
                "attribute_no": 2,
                "dataset_id": "FX",
                "attribute_id": "first",
                "attribute_index": 3,
            },
            {
                "attribute_no": 3,
                "dataset_id": "RATES",
                "attribute_id": "other",
                "attribute_index": 0,
            },
        ],
        "distribution_files": [
            make_distribution_file("FX", "v1", "csv", b"one", file_id=1),
            make_distribution_file("FX", "v2", "csv", b"", file_id=2),
        ],
        "change_pages": [{"listing_id": 1, "page_no": 1, "payload": feed}],
        "lineage_requests": [
            {"request_id": 1, **link, "source_nodes": [node("FX_SPOT"), node("RATES")]}
        ],
    }
    return Catalog(
        spark, odd_catalog.write(tmp_path_factory.mktemp("small_catalog"), tables)
    )


def test_listing_applies_filter_order_and_limit(catalog):
    attributes_df = catalog.listing(
        "dataset_attributes", ["attribute_id"], dataset_id="FX"
    )
    assert attributes_df.collect() == [("first",), ("second",)]
    assert catalog.listing("datasets", ["dataset_id"], limit=2).collect() == [
        ("FX_SPOT",),
        ("RATES",),
    ]


@pytest.mark.parametrize(
    ("arguments", "found"),
    [
        ({"contains": "fx"}, ["FX", "FX_SPOT", "RATES"]),
        ({"contains": "fx", "id_only": True}, ["FX", "FX_SPOT"]),
        ({"contains": "FX", "status": "Available"}, ["FX"]),
        ({"products": "MACRO"}, ["RATES"]),
        ({"limit": 2, "status": "Subscribed"}, []),
    ],
    ids=[
        "anywhere",
        "identifier only",
        "exact identifier wins",
        "by product",
        "limit before status",
    ],
)
def test_search_datasets_returns_matches_in_default_catalog(catalog, arguments, found):
    assert collect_sorted_rows(
        catalog.search_datasets(**arguments), "dataset_id"
    ) == list(zip(found))


def test_search_products_matches_id_or_description(catalog):
    assert collect_sorted_rows(catalog.search_products("macro"), "product_id") == [
        ("MACRO",),
        ("TRADING",),
    ]
    assert collect_sorted_rows(
        catalog.search_products("macro", id_only=True), "product_id"
    ) == [("MACRO",)]


def test_lineage_masks_restricted_neighbours(catalog):
    assert collect_sorted_rows(
        catalog.lineage("FX"), "relation", "neighbour_dataset", "neighbour_title"
    ) == [
        ("source", "Access Restricted", "Access Restricted"),
        ("source", "FX_SPOT", "Spot"),
    ]


def test_format_inference_requires_exactly_one_format(catalog):
    assert catalog.sole_format("FX") == "csv"
    for dataset in ("FX_SPOT", "RATES"):
        with pytest.raises(ValueError, match="Name a format"):
            catalog.sole_format(dataset)


def test_read_bytes_returns_raw_distribution_content(catalog):
    assert collect_sorted_rows(catalog.read_bytes("FX", "v1", "csv")) == [
        ("csv", b"one")
    ]
    assert (
        collect_sorted_rows(catalog.read_bytes("FX", "v1", "csv", file_names=["piece"]))
        == []
    )
