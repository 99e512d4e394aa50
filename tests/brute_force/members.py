import datetime as dt
from collections import Counter

from tests.brute_force import rules


def _get_download_requests(tables):
    return [
        (request, fields)
        for request, fields in rules.calls(tables, "member", "download")
        if fields.is_readable
    ]


def _to_iso_string(text):
    timestamp = rules.parse_timestamp(text)
    return (
        timestamp
        and (
            timestamp.date() if timestamp.time() == dt.time() else timestamp
        ).isoformat()
    )


def parse_date_expressions(tables):
    for request, fields in _get_download_requests(tables):
        text = fields.text("dt_str", "latest")
        bounds = text.split(":")
        if len(bounds) == 1:
            yield request.request_id, text, (
                "latest" if text == "latest" else "member"
            ), _to_iso_string(text), _to_iso_string(text)
        elif len(bounds) == 2 and all(
            not bound or rules.parse_timestamp(bound) for bound in bounds
        ):
            yield request.request_id, text, "range", *map(_to_iso_string, bounds)
        else:
            yield request.request_id, text, "invalid", None, None


def resolve_requested_members(tables):
    members_by_dataset = rules.group_by(tables.series_members, rules.dataset)
    for request, fields in _get_download_requests(tables):
        key = request.catalog_id, request.parent_id
        for member_id in rules.select_members(
            members_by_dataset[key], fields.text("dt_str", "latest")
        ):
            yield request.request_id, *key, member_id


def _get_formats_by_dataset(tables):
    feed_entries = rules.get_feed_entries(tables).items()
    return {
        key: sorted({rules.value_at(entry, 6) for entry in entries} - {None})
        for key, entries in feed_entries
    }


def plan_downloads(tables, sample_format=None):
    formats_by_dataset = _get_formats_by_dataset(tables)
    subscribed = rules.subscribed(tables)
    members_by_request = rules.group_by(
        resolve_requested_members(tables), lambda row: row[0]
    )
    files_by_address = rules.group_by(tables.distribution_files, rules.address)
    for request, fields in _get_download_requests(tables):
        key = (request.catalog_id, request.parent_id)
        requested_format = fields.text("dataset_format")
        if sample_format and fields.text("dt_str") == "sample":
            requested_format = sample_format
        available_formats, members = (
            formats_by_dataset.get(key, []),
            members_by_request[request.request_id],
        )
        file_format = (
            requested_format
            if requested_format is not None or not available_formats
            else available_formats[0]
        )
        errors = {
            "not_subscribed": key not in subscribed,
            "no_distributions": not available_formats,
            "format_unavailable": file_format not in available_formats,
            "format_ambiguous": requested_format is None and len(available_formats) > 1,
            "no_members": not members,
            "format_unsupported": file_format not in rules.SERVABLE_FORMATS,
        }
        if any(errors.values()):
            yield request.request_id, next(
                filter(errors.get, errors)
            ), None, None, None, None
        else:
            sizes = [
                len(file.file_bytes)
                for member in members
                for file in files_by_address[*member[1:], file_format]
            ]
            yield request.request_id, "ready", file_format, len(members), len(
                sizes
            ), sum(sizes)


def delete_members(tables):
    deleted_keys = {
        (request.catalog_id, request.parent_id)
        for request, _ in rules.calls(tables, "member", "delete_all")
    }
    for request, fields in rules.calls(tables, "member", "delete"):
        member_ids = fields.get("series_members", list) or [
            fields.text("series_members")
        ]
        deleted_keys |= {
            (request.catalog_id, request.parent_id, rules.as_text(member_id))
            for member_id in member_ids
        }
    listing_counts, row_counts, file_counts = (
        Counter(map(rules.member, table))
        for table in (
            tables.series_members,
            tables.series_rows,
            tables.distribution_files,
        )
    )
    for member in {*listing_counts, *row_counts, *file_counts}:
        if member not in deleted_keys and member[:2] not in deleted_keys:
            yield *member, member in listing_counts, row_counts[member], file_counts[
                member
            ]


def resolve_formats(tables):
    formats_by_dataset = _get_formats_by_dataset(tables)
    for key in map(rules.dataset, tables.datasets):
        formats = formats_by_dataset.get(key, [])
        if len(formats) == 1 and formats[0] in rules.SERVABLE_FORMATS:
            yield *key, formats, "resolved", formats[0], formats[0] in (
                "csv",
                "parquet",
                "json",
                "raw",
            )
        else:
            yield *key, formats, {0: "none", 1: "unsupported"}.get(
                len(formats), "ambiguous"
            ), None, False


def feed_member_formats(tables):
    for key, entries in rules.get_feed_entries(tables).items():
        for entry_no, entry in enumerate(entries, 1):
            if len((entry or {}).get("values") or []) > 6:
                yield *key, entry_no, *entry["values"][5:7]


def feed_remote_state(tables):
    tokens = rules.get_remote_tokens(tables)
    for address, entry in rules.get_current_entries(tables).items():
        catalog, dataset, member, file_format = address
        name = (
            rules.sanitize_name(f"{dataset}__{catalog}__{member}") + f".{file_format}"
        )
        url = f"{catalog}/datasets/{dataset}/datasetseries/{member}/distributions/{file_format}"
        paths = f"{catalog}/{dataset}/{member}/{name}", f"{catalog}/{dataset}/{name}"
        yield *address, url, *paths, rules.try_cast(
            rules.value_at(entry, 1), "Long"
        ), tokens[address]


def merge_listing_pages(tables):
    for listing_id, rows in rules.group_by(
        tables.change_pages, lambda page: page.listing_id
    ).items():
        pages = [
            page for _, page in sorted({page.page_no: page for page in rows}.items())
        ]
        bodies = [rules.parse_json_object(page.payload) for page in pages]
        row_prefix = (listing_id, pages[0].catalog_id, len(pages))
        if None in bodies:
            yield *row_prefix, "unreadable", None, None, None
            continue
        bodies_to_merge = bodies if bodies[0].get("datasets") is not None else []
        keys = [
            (item or {}).get("key")
            for body in bodies_to_merge
            for item in body.get("datasets") or []
        ]
        yield *row_prefix, "merged" if keys else "no_data", bodies[0].get(
            "lastModified"
        ), bodies[0].get("checksum"), keys


def read_paged_listings(tables):
    for listing_id, pages in rules.group_by(
        tables.change_pages, lambda page: page.listing_id
    ).items():
        payloads = {page.page_no: page.payload for page in pages}
        bodies = [
            rules.parse_json_object(payloads[page_no]) for page_no in sorted(payloads)
        ]
        if None in bodies or bodies[0].get("datasets") is None:
            continue
        items = (item or {} for body in bodies for item in body.get("datasets") or [])
        for item_no, item in enumerate(items, 1):
            yield listing_id, item_no, item.get("key"), item.get("lastModified"), len(
                item.get("distributions") or []
            )
