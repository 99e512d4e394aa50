import string
from collections import Counter

from tests.brute_force import rules
from tests.brute_force.rules import TODAY, PayloadFields, normalize_whitespace

LIFECYCLE_VERBS = ("create", "update", "patch", "delete")


def _normalize_identifier(fields):
    return normalize_whitespace(fields.text("identifier", "")).replace(" ", "_") or None


def _texts(fields, identifier, *names):
    title = (
        normalize_whitespace(fields.text("title"))
        if fields.text("title")
        else rules.titled(identifier.replace("_", " "))
    )
    return [
        title,
        *(
            normalize_whitespace(fields.text(name)) if fields.text(name) else title
            for name in names
        ),
    ]


def _register(requests, existing_keys, build_row):
    for request, fields in requests:
        identifier = _normalize_identifier(fields)
        row = build_row(fields, identifier or "")
        if not identifier or PayloadFields.BAD_DATE in row:
            yield request.request_id, "invalid", request.catalog_id, None, *[
                None
            ] * len(row)
        else:
            key = request.catalog_id, identifier
            yield request.request_id, (
                "exists" if key in existing_keys else "created"
            ), *key, *row
            existing_keys.add(key)


def register_datasets(tables):
    def build_row(fields, identifier):
        return [
            *_texts(fields, identifier, "description"),
            *map(fields.list, ("category", "region", "tags")),
            fields.list("delivery_channel", ["API"]),
            *map(
                fields.text,
                ("frequency", "status", "type"),
                ("Once", "Available", "Source"),
            ),
            fields.flag("is_raw_data", True),
            fields.flag("is_restricted"),
            fields.date("created_date", TODAY),
            fields.date("modified_date", TODAY),
        ]

    return _register(
        rules.calls(tables, "dataset", "create"),
        set(map(rules.dataset, tables.datasets)),
        build_row,
    )


def register_products(tables):
    def build_row(fields, identifier):
        return [
            *_texts(fields, identifier, "description", "short_abstract"),
            *map(
                fields.list,
                ("category", "region", "delivery_channel"),
                (None, ["Global"], ["API"]),
            ),
            fields.flag("is_active", True),
            fields.text("status", "Available"),
            fields.date("release_date", TODAY),
        ]

    existing_keys = {(row.catalog_id, row.product_id) for row in tables.products}
    return _register(rules.calls(tables, "product", "create"), existing_keys, build_row)


def upsert_dataset_attributes(tables):
    dataset_keys = set(map(rules.dataset, tables.datasets))
    state = {
        (*rules.dataset(a), a.attribute_id): (
            a.attribute_index,
            a.data_type,
            a.title,
            a.description,
            a.is_dataset_key,
        )
        for a in tables.dataset_attributes
    }
    for request, fields in rules.calls(tables, "attribute", "create", "delete"):
        key = request.catalog_id, request.parent_id
        attribute_id = _normalize_identifier(fields)
        data_type = rules.type_name(fields.text("data_type"))
        if key in dataset_keys and request.verb == "delete":
            state.pop((*key, request.entity_id), None)
        elif key in dataset_keys and attribute_id and data_type:
            index = rules.try_cast(fields.text("index"), "Integer")
            text_values = _texts(fields, attribute_id, "description")
            state[*key, attribute_id] = (
                -1 if index is None else index,
                data_type,
                *text_values,
                fields.flag("is_dataset_key", False),
            )
    return [(*key, *values) for key, values in state.items()]


def application(value):
    if isinstance(value, dict):
        return rules.as_text(value.get("id")), rules.as_text(value.get("type"))
    return (
        (None, None)
        if rules.as_text(value) is None
        else (rules.as_text(value), "Application (SEAL)")
    )


def register_catalog_attributes(tables):
    existing_keys = set()
    for request, fields in rules.calls(tables, "catalog_attribute", "create"):
        application_id, application_type = application(
            fields.get("application_id", str, int, float, dict)
        )
        row = {
            "attribute_id": _normalize_identifier(fields),
            "data_type": rules.type_name(fields.text("data_type")),
            "publisher": fields.text("publisher"),
            "application_id": application_id,
        }
        key = (request.catalog_id, row["attribute_id"])
        errors = [name for name, value in row.items() if value is None]
        outcome = (
            "invalid" if errors else "exists" if key in existing_keys else "created"
        )
        existing_keys |= set() if errors else {key}
        yield request.request_id, outcome, errors, key[
            0
        ], *row.values(), application_type, fields.flag("is_key_data_element")


def _parse_yes_no(value):
    return (
        {"yes": True, "no": False}.get(rules.lower(rules.strip(value)))
        if isinstance(value, str)
        else value
    )


def _parse_report(fields):
    row = {
        name: normalize_whitespace(fields.text(name))
        for name in ("title", "description")
    }
    row |= {
        name: fields.text(name) for name in ("frequency", "category", "sub_category")
    }
    row |= {
        name: normalize_whitespace(fields.text(name))
        for name in ("business_domain", "lob")
    }
    row |= {
        name: fields.get(name, str, bool)
        for name in ("regulatory_related", "mnpi_indicator")
    }
    missing_fields = [
        name
        for name, value in row.items()
        if value in (None, "") and name not in ("lob", "mnpi_indicator")
    ]
    for node in ("owner_node", "publisher_node"):
        node_fields = {
            name: fields.text(name) for name in (f"{node}_name", f"{node}_type")
        }
        row |= node_fields
        missing_fields += [] if all(node_fields.values()) else [node]
    return row, missing_fields


def load_reports(tables):
    for request, fields in rules.calls(tables, "report", "create"):
        row, missing_fields = _parse_report(fields)
        row |= {
            name: _parse_yes_no(row[name])
            for name in ("regulatory_related", "mnpi_indicator")
        }
        yield request.request_id, request.entity_id, not missing_fields, missing_fields, *row.values()


def _replay_requests(requests, parse_row, get_updates):
    state = {}
    for request, fields in requests:
        if request.entity_id is None or (request.verb == "create") == (
            request.entity_id in state
        ):
            continue
        row, errors = parse_row(fields)
        if request.verb == "delete":
            del state[request.entity_id]
        elif request.verb == "create" and not errors:
            state[request.entity_id] = row | {"last": request.request_id}
        elif request.verb != "create" and fields.is_readable:
            state[request.entity_id] |= get_updates(request.verb, row) | {
                "last": request.request_id
            }
    return state.items()


def maintain_reports(tables):
    def get_updates(verb, row):
        return {
            name: value
            for name, value in row.items()
            if name != "title" and (verb == "update" or value is not None)
        }

    for report_id, row in _replay_requests(
        rules.calls(tables, "report", *LIFECYCLE_VERBS), _parse_report, get_updates
    ):
        output_values = map(
            row.get, ("title", "description", "frequency", "category", "lob")
        )
        yield report_id, *output_values, _parse_yes_no(row["regulatory_related"]), row[
            "last"
        ]


def load_report_attributes(tables):
    for request, fields in rules.calls(tables, "report_attribute", "create"):
        names = (
            "source_identifier",
            "title",
            "description",
            "technical_data_type",
            "path",
        )
        yield request.request_id, request.parent_id, request.entity_id, fields.is_readable, *map(
            fields.text, names
        )


def maintain_report_attributes(tables):
    state = {}
    deleted_keys = set()
    rejected_counts = Counter()
    for request, fields in rules.calls(tables, "report_attribute", *LIFECYCLE_VERBS):
        key = request.entity_id
        values = [
            fields.text(name)
            for name in (
                "source_identifier",
                "description",
                "technical_data_type",
                "path",
            )
        ]
        is_valid_transition = (
            key is not None
            and key not in deleted_keys
            and (request.verb == "create") != (key in state)
        )
        if not is_valid_transition or not (
            fields.is_readable or request.verb == "delete"
        ):
            rejected_counts[key] += 1
        elif request.verb == "create":
            state[key] = [request.parent_id, fields.text("title"), *values]
        elif request.verb == "delete":
            deleted_keys.add(key)
        else:
            pairs = zip(state[key][2:], values)
            state[key][2:] = [
                old if new is None and request.verb == "patch" else new
                for old, new in pairs
            ]
    return [
        (key, *row, key in deleted_keys, rejected_counts[key])
        for key, row in state.items()
    ]


def _parse_dataflow(fields):
    row, errors = {}, []
    for role in ("provider", "consumer"):
        node = fields.get(f"{role}_node", dict) or {}
        node_fields = {
            f"{role}_{key}": normalize_whitespace(rules.as_text(node.get(key))) or None
            for key in ("name", "type")
        }
        row |= node_fields
        errors += [] if all(node_fields.values()) else [f"{role}_node"]
    detail_fields = (
        "connection_type",
        "description",
        "transport_type",
        "frequency",
        "start_time",
    )
    row |= {
        name: normalize_whitespace(fields.text(name)) or None for name in detail_fields
    }
    datasets = fields.get("datasets", dict, list)
    entries = [datasets] if isinstance(datasets, dict) else datasets or []
    row["dataset_ids"] = [
        rules.as_text(entry.get("identifier")) if isinstance(entry, dict) else None
        for entry in entries
    ]
    return row, errors + ([] if row["connection_type"] else ["connection_type"])


def load_dataflows(tables):
    for request, fields in rules.calls(tables, "dataflow", "create"):
        row, errors = _parse_dataflow(fields)
        yield request.request_id, request.entity_id, not errors, errors, *row.values()


def maintain_dataflows(tables):
    mutable_fields = (
        "connection_type",
        "description",
        "transport_type",
        "frequency",
        "dataset_ids",
    )

    def get_updates(_, row):
        return {name: row[name] for name in mutable_fields if row[name] is not None}

    for flow_id, row in _replay_requests(
        rules.calls(tables, "dataflow", *LIFECYCLE_VERBS), _parse_dataflow, get_updates
    ):
        yield flow_id, row["provider_name"], row["consumer_name"], *map(
            row.get, mutable_fields
        )


def copy_between_catalogs(tables):
    first_product_by_dataset = {
        (product.catalog_id, rules.lower(dataset_id)): product.product_id
        for product in sorted(tables.products, key=lambda row: -row.product_no)
        for dataset_id in product.dataset_ids or []
        if dataset_id is not None
    }
    for entity, table in (("dataset", tables.datasets), ("product", tables.products)):
        source_rows = {
            (row.catalog_id, getattr(row, f"{entity}_id")): row for row in table
        }
        existing_keys = set(source_rows)
        for request, fields in rules.calls(tables, entity, "copy"):
            target_catalog = fields.text("catalog_to")
            source_row = source_rows.get((request.catalog_id, request.entity_id))
            row_prefix = request.request_id, entity, request.entity_id, target_catalog
            if (
                target_catalog is None
                or not source_row
                or (target_catalog, request.entity_id) in existing_keys
            ):
                yield *row_prefix, (
                    "invalid"
                    if target_catalog is None
                    else "exists" if source_row else "not_found"
                ), *[None] * 4
            else:
                existing_keys.add((target_catalog, request.entity_id))
                lookup_key = request.catalog_id, rules.lower(request.entity_id)
                product_id = (
                    first_product_by_dataset.get(lookup_key)
                    if entity == "dataset"
                    else None
                )
                yield *row_prefix, "copied", source_row.status, source_row.categories, source_row.regions, product_id


def maintain_datasets(tables):
    state = {
        rules.dataset(row): [
            row.title,
            row.description,
            row.tags,
            row.status,
            row.frequency,
            row.is_active,
            row.modified_date,
        ]
        for row in tables.datasets
    }
    for request, fields in rules.calls(
        tables, "dataset", "update", "activate", "delete"
    ):
        key, modified_date = (request.catalog_id, request.entity_id), fields.date(
            "modified_date", TODAY
        )
        if key not in state:
            continue
        if request.verb == "delete":
            del state[key]
        elif request.verb == "activate":
            state[key][5] = True
        elif fields.is_readable and PayloadFields.BAD_DATE not in (
            fields.date("created_date"),
            modified_date,
        ):
            metadata = (
                fields.list("tags"),
                fields.text("status", "Available"),
                fields.text("frequency", "Once"),
            )
            state[key] = [
                *_texts(fields, key[1], "description"),
                *metadata,
                fields.flag("is_active"),
                str(modified_date),
            ]
    return [(*key, *row) for key, row in state.items()]


def maintain_products(tables):
    state = {
        (p.catalog_id, p.product_id): (
            p.title,
            p.short_abstract,
            p.regions,
            p.is_active,
            p.status,
            p.release_date,
        )
        for p in tables.products
    }
    for request, fields in rules.calls(tables, "product", "update", "delete"):
        key, release_date = (request.catalog_id, request.entity_id), fields.date(
            "release_date"
        )
        if request.verb == "delete":
            state.pop(key, None)
        elif (
            key in state
            and fields.is_readable
            and release_date != PayloadFields.BAD_DATE
        ):
            status = fields.text("status", "Available")
            metadata = (
                fields.list("region", ["Global"]),
                fields.flag("is_active", True),
                status,
            )
            state[key] = (
                *_texts(fields, key[1], "short_abstract"),
                *metadata,
                release_date and str(release_date),
            )
    return [(*key, *row) for key, row in state.items()]


def maintain_product_links(tables):
    links = {
        (row.catalog_id, row.product_id): {
            rules.lower(dataset_id)
            for dataset_id in row.dataset_ids or []
            if dataset_id is not None
        }
        for row in tables.products
    }
    for request, fields in rules.calls(
        tables, "dataset", "add_to_product", "remove_from_product"
    ):
        dataset_keys = links.get((request.catalog_id, fields.text("product")))
        if dataset_keys is not None and request.entity_id is not None:
            (
                dataset_keys.add
                if request.verb == "add_to_product"
                else dataset_keys.discard
            )(rules.lower(request.entity_id))
    return [
        (*product, key)
        for product, dataset_keys in links.items()
        for key in dataset_keys
    ]


def _to_snake_case(key):
    lowercase, parts = set(string.ascii_lowercase), []
    for i, char in enumerate(key):
        is_boundary = i and (
            key[i + 1 : i + 2] in lowercase
            or key[i - 1] in lowercase | set(string.digits)
        )
        parts.append(
            "_" + char if is_boundary and char in string.ascii_uppercase else char
        )
    return rules.lower("".join(parts))


def normalise_payload_fields(tables):
    for request in rules.deduplicate_and_sort_requests(
        r for r in tables.catalog_requests if r.verb in ("create", "update", "patch")
    ):
        document = rules.parse_json_object(request.payload)
        if document is None:
            yield request.request_id, False, None, None
            continue
        populated_keys = [
            key
            for key, v in document.items()
            if v is not None and not (isinstance(v, str) and not rules.strip(v))
        ]
        snake_case_keys = list(map(_to_snake_case, populated_keys))
        camel_case_keys = [
            name.split("_")[0] + "".join(map(rules.titled, name.split("_")[1:]))
            for name in snake_case_keys
        ]
        yield request.request_id, True, snake_case_keys, camel_case_keys
