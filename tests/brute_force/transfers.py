import datetime as dt
from collections import Counter
from types import SimpleNamespace

from tests.brute_force import members, reading, rules


def _build_target_path(file, main_stem, *folders):
    stem = main_stem if file.file_name == file.file_format else file.file_name
    return "/".join([*folders, f"{rules.sanitize_name(stem)}.{file.file_format}"])


def _standard_stem(catalog_id, dataset_id, member_id):
    return f"{dataset_id}__{catalog_id}__{member_id}"


def _simulate_downloads(tables, targets, conflict_outcome, reverse=False):
    verified_ids = rules.get_verified_file_ids(tables)
    written_paths = set()
    for file, path in sorted(
        targets, key=lambda target: target[0].file_id, reverse=reverse
    ):
        outcome = (
            "failed"
            if file.file_id not in verified_ids
            else conflict_outcome if path in written_paths else "written"
        )
        if outcome == "written":
            written_paths.add(path)
        yield file, path, outcome


def download_date_range(tables):
    selected_members = rules.select_subscribed_members(tables, "20250101:20250331")
    files = [
        file
        for file in rules.get_files_by_format(tables, "csv")
        if rules.member(file) in selected_members
    ]
    targets = [
        (file, _build_target_path(file, file.dataset_id, *rules.member(file)))
        for file in files
    ]
    for file, path, outcome in _simulate_downloads(tables, targets, "skipped"):
        yield file.file_id, path, outcome, outcome == "failed"


def download_latest_forced(tables):
    selected_members = rules.select_subscribed_members(tables, "latest")
    targets = [
        (
            file,
            _build_target_path(
                file, _standard_stem(*rules.member(file)), *rules.dataset(file)
            ),
        )
        for file in tables.distribution_files
        if rules.member(file) in selected_members
        and file.file_format in rules.SERVABLE_FORMATS
    ]
    for file, path, outcome in _simulate_downloads(
        tables, targets, "overwritten", reverse=True
    ):
        yield file.file_id, file.member_id, path, outcome


def download_resume(tables):
    subscribed = rules.subscribed(tables)
    mirror = rules.get_scanned_files(tables, "mirror")
    targets = [
        (
            file,
            _build_target_path(
                file, _standard_stem(*rules.member(file)), *rules.member(file)
            ),
        )
        for file in tables.distribution_files
        if rules.dataset(file) in subscribed
        and file.file_format in rules.SERVABLE_FORMATS
    ]
    for file, path, outcome in _simulate_downloads(tables, targets, "skipped"):
        yield file.file_id, path, (
            "kept" if path in mirror else outcome
        ), path in mirror or outcome != "failed"


def download_requested_files(tables):
    formats = {plan[0]: plan[2] for plan in members.plan_downloads(tables)}
    requested = {
        (*member, formats[request_id])
        for request_id, *member in members.resolve_requested_members(tables)
    }
    targets = [
        (
            file,
            _build_target_path(
                file, _standard_stem(*rules.member(file)), *rules.member(file)
            ),
        )
        for file in tables.distribution_files
        if rules.address(file) in requested
    ]
    for file, path, outcome in _simulate_downloads(tables, targets, "skipped"):
        yield file.file_id, *rules.address(file), path, outcome


def _resolve_upload_addresses(tables):
    datasets = {rules.dataset(row): row for row in tables.datasets}
    for path, file in rules.get_scanned_files(tables, "mirror").items():
        address = rules.parse_standard_address(path)
        if address and address[:2] in datasets:
            is_raw = (
                datasets[address[:2]].is_raw_data
                and address[3] not in rules.KNOWN_FORMATS
            )
            yield file, (*address[:3], "raw" if is_raw else address[3])
        else:
            yield file, None


def upload_named_files(tables):
    for address, files in rules.group_by(
        _resolve_upload_addresses(tables), lambda pair: pair[1]
    ).items():
        max_path = max(file.file_path for file, _ in files)
        for file, _ in files:
            if address:
                outcome = "uploaded" if file.file_path == max_path else "replaced"
                digest = "SHA-256=" + rules.token(file.file_bytes)
                yield file.file_path, outcome, *address, digest, rules.TODAY, dt.date(
                    2199, 12, 31
                )
            else:
                outcome = (
                    "unknown_dataset"
                    if rules.parse_standard_address(file.file_path)
                    else "bad_name"
                )
                yield file.file_path, outcome, *[None] * 7


def upload_and_read_back(tables):
    local_files = rules.get_scanned_files(tables, "mirror")
    verified_ids = rules.get_verified_file_ids(tables) | {None}
    remote_files = rules.group_by(tables.distribution_files, rules.address)
    known_members = set(map(rules.member, tables.series_members))
    for path, outcome, *details in upload_named_files(tables):
        if outcome == "uploaded":
            address = tuple(details[:4])
            upload = SimpleNamespace(
                file_id=None,
                file_name=address[3],
                file_bytes=local_files[path].file_bytes,
            )
            remote_files[address] = [
                upload,
                *(
                    file
                    for file in remote_files[address]
                    if file.file_name != address[3]
                ),
            ]
            known_members.add(address[:3])
    subscribed = rules.subscribed(tables)
    for address, files in remote_files.items():
        is_readable = (
            address[:3] in known_members
            and address[:2] in subscribed
            and address[3] in reading.TABULAR_FORMATS
        )
        if is_readable and all(file.file_id in verified_ids for file in files):
            for file, quote in reading.read_quotes(files, address[3]) or []:
                yield *address, file.file_name, file.file_id is None, *quote


def upload_directories(tables):
    known_datasets = {rules.dataset(row) for row in tables.datasets}
    files = []
    uploaded_addresses = set()
    for path in sorted(rules.get_scanned_files(tables, "outbox"), reverse=True):
        segments = path.split("/")
        if len(segments) >= 4:
            flat_name = "__".join(segments[2:])
            stem, extension = (
                flat_name.rsplit(".", 1) if "." in flat_name else (flat_name, "")
            )
            file_format = (
                rules.lower(extension)
                if rules.lower(extension) in rules.KNOWN_FORMATS
                else "raw"
            )
            files.append(
                (
                    path,
                    flat_name,
                    tuple(segments[:3]),
                    (*segments[:2], stem, file_format),
                )
            )
    raw_file_counts = Counter(
        folder for _, _, folder, address in files if address[3] == "raw"
    )
    for path, flat_name, folder, address in files:
        if raw_file_counts[folder] > 1:
            outcome = "too_many_raw"
        elif address[:2] not in known_datasets:
            outcome = "unknown_dataset"
        else:
            outcome = "replaced" if address in uploaded_addresses else "uploaded"
            uploaded_addresses.add(address)
        yield path, flat_name, *address, outcome


def _validate_schema(content, is_raw_data, attributes):
    sorted_attributes = sorted(
        attributes,
        key=lambda a: (
            -1 if a.attribute_index is None else a.attribute_index,
            a.attribute_no,
        ),
    )
    dtypes = [rules.type_name(attribute.data_type) for attribute in sorted_attributes]
    header, records = rules.parse_csv(content)
    if is_raw_data is not False:
        return "unchecked", None, None, None
    if not dtypes or None in dtypes:
        return "no_schema", None, None, None
    if header != [attribute.attribute_id for attribute in sorted_attributes]:
        return "bad_header", None, None, None
    for record_no, fields in enumerate(records, 1):
        if len(fields) != len(header):
            return "bad_record", record_no, None, None
    for record_no, fields in enumerate(records, 1):
        for name, dtype, value in zip(header, dtypes, fields):
            if value and rules.try_cast(value, dtype) is None:
                return "bad_value", record_no, name, value
    return "accepted", None, None, None


def upload_with_schema_check(tables):
    datasets = {rules.dataset(row): row for row in tables.datasets}
    attributes = rules.group_by(tables.dataset_attributes, rules.dataset)
    for path, file in rules.get_scanned_files(tables, "mirror").items():
        address = rules.parse_standard_address(path)
        if address and address[3] == "csv" and (key := address[:2]) in datasets:
            yield path, *key, *_validate_schema(
                file.file_bytes, datasets[key].is_raw_data, attributes[key]
            )


def sync_upload(tables):
    remote_tokens = rules.get_remote_tokens(tables)
    for file, address in _resolve_upload_addresses(tables):
        if address and rules.token(file.file_bytes) != remote_tokens.get(address):
            yield file.file_path, *address, rules.token(
                file.file_bytes
            ), remote_tokens.get(address)


def _get_local_tokens(tables):
    files_by_address = rules.group_by(
        rules.get_scanned_files(tables, "mirror").values(),
        lambda file: rules.parse_standard_address(file.file_path),
    )
    return {
        address: {rules.token(file.file_bytes) for file in files}
        for address, files in files_by_address.items()
        if address
    }


def sync_download(tables):
    active_datasets = {
        (product.catalog_id, rules.lower(dataset_id))
        for product in tables.products
        for dataset_id in product.dataset_ids or []
        if product.is_active and dataset_id is not None
    }
    main_files = {
        rules.address(file): file
        for file in tables.distribution_files
        if file.file_name == file.file_format
    }
    local_tokens = _get_local_tokens(tables)
    for address, token in rules.get_remote_tokens(tables).items():
        if (
            address[0],
            rules.lower(address[1]),
        ) in active_datasets and token not in local_tokens.get(address, ()):
            file = main_files.get(address)
            path = "/".join(
                [
                    *address[:3],
                    f"{rules.sanitize_name(_standard_stem(*address[:3]))}.{address[3]}",
                ]
            )
            yield *address, path, (
                "not_found"
                if not file
                else "written" if rules.checksum_matches(file) else "failed"
            )


def sync_continuous(tables):
    remote_tokens, token_cache = rules.get_remote_tokens(tables), {}
    for scan_no in sorted(
        {file.scan_no for file in tables.local_files if file.tree_name == "mirror"}
    ):
        files = [
            file
            for path, file in sorted(
                rules.get_scanned_files(tables, "mirror", scan_no).items()
            )
        ]
        token_cache = {
            (f.file_path, f.mtime): token_cache.get((f.file_path, f.mtime))
            or rules.token(f.file_bytes)
            for f in files
        }
        candidates = {
            rules.parse_standard_address(path): (path, token)
            for (path, _), token in token_cache.items()
        }
        for address, (path, token) in candidates.items():
            if address and remote_tokens.get(address) != token:
                remote_tokens[address] = token
                yield scan_no, *address, path, token


def sync_continuous_download(tables):
    local_tokens = _get_local_tokens(tables)
    files = sorted(tables.distribution_files, key=lambda file: file.file_id)
    remote_files = {
        rules.address(file): file
        for file in files
        if file.file_name == file.file_format
    }
    revisions = sorted(
        tables.file_revisions, key=lambda file: (file.feed_no, file.revision_id)
    )
    for feed_no, pages in sorted(
        rules.group_by(tables.feed_snapshots, lambda page: page.feed_no).items()
    ):
        remote_files |= {
            rules.address(file): file for file in revisions if file.feed_no <= feed_no
        }
        for address, token in rules.get_remote_tokens(
            SimpleNamespace(change_pages=pages)
        ).items():
            if token not in local_tokens.get(address, ()):
                file = remote_files.get(address)
                path = "/".join(
                    [
                        *address[:3],
                        f"{rules.sanitize_name(_standard_stem(*address[:3]))}.{address[3]}",
                    ]
                )
                if file and rules.checksum_matches(file):
                    local_tokens[address] = {rules.token(file.file_bytes)}
                    yield feed_no, *address, path, "written", *local_tokens[address]
                else:
                    yield feed_no, *address, path, (
                        "failed" if file else "not_found"
                    ), None


def mirror_audit(tables):
    local = _get_local_tokens(tables)
    remote = rules.get_remote_tokens(tables)
    for key, addresses in rules.group_by(
        {*local, *remote}, lambda address: address[:2]
    ).items():
        matches = [
            local[address] == {remote[address]}
            for address in addresses
            if address in local and address in remote
        ]
        missing_counts = (
            sum(address not in side for address in addresses)
            for side in (remote, local)
        )
        yield *key, matches.count(True), matches.count(False), *missing_counts
