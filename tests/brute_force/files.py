import re

from tests.brute_force import rules


def check_file_names(tables):
    for path in {
        file.file_path for file in tables.local_files if file.tree_name == "mirror"
    }:
        name = path.rpartition("/")[2]
        stem, _, extension = name.partition(".")
        parts = stem.split("__")
        is_valid = len(parts) == 3 and all(parts[:2])
        suffix_start = (
            name.rfind(".") if 0 < name.rfind(".") < len(name) - 1 else len(name)
        )
        yield path, is_valid, *(
            [*parts, extension] if is_valid else [None] * 4
        ), rules.sanitize_name(name[:suffix_start]) + name[suffix_start:]


def _get_current_files(tables):
    return [
        file
        for tree in ("mirror", "outbox")
        for file in rules.get_scanned_files(tables, tree).values()
    ]


def multipart_chunk_digests(tables):
    for file in _get_current_files(tables):
        content = file.file_bytes
        file_checksum = "SHA-256=" + rules.token(file.file_bytes, 4096)
        for part_no, offset in enumerate(range(0, len(content) or 1, 4096), 1):
            chunk = content[offset : offset + 4096]
            yield file.tree_name, file.file_path, part_no, len(
                chunk
            ), "SHA-256=" + rules.token(chunk), file_checksum


def file_digests(tables):
    for file in _get_current_files(tables):
        for algorithm in rules.CHECKSUM_ALGORITHMS:
            digest = rules.digest(algorithm, file.file_bytes)
            yield file.tree_name, file.file_path, algorithm, rules.b64(
                digest
            ), rules.b64(rules.digest(algorithm, digest))


def verify_checksums(tables):
    exempt_datasets = rules.get_checksum_exempt_datasets(tables)
    for file in tables.distribution_files:
        checksum = file.checksum_text
        algorithm = file.checksum_algorithm
        if not checksum and not algorithm and rules.dataset(file) in exempt_datasets:
            yield file.file_id, "skipped", None
        elif not checksum or not algorithm:
            yield file.file_id, "missing", None
        elif algorithm not in rules.CHECKSUM_ALGORITHMS:
            yield file.file_id, "unsupported", None
        else:
            digest = rules.digest(algorithm, file.file_bytes)
            computed = (
                rules.digest(algorithm, digest)
                if re.search(r"-[0-9]+\Z", checksum)
                else digest
            )
            yield file.file_id, (
                "ok" if rules.checksum_matches(file) else "mismatch"
            ), rules.b64(computed)


def incremental_local_state(tables):
    scan_numbers = rules.get_scan_numbers(tables)
    previous_files = (
        rules.get_scanned_files(tables, "mirror", scan_numbers[-2])
        if len(scan_numbers) > 1
        else {}
    )
    for path, file in rules.get_scanned_files(tables, "mirror").items():
        if rules.parse_standard_address(path):
            is_unchanged = (
                path in previous_files and previous_files[path].mtime == file.mtime
            )
            yield path, file.mtime, not is_unchanged, rules.token(
                (previous_files[path] if is_unchanged else file).file_bytes
            )


def tree_change_detection(tables):
    old_mtimes = {}
    for scan_no in rules.get_scan_numbers(tables):
        files = rules.get_scanned_files(tables, "mirror", scan_no)
        new_mtimes = {
            path: file.mtime
            for path, file in files.items()
            if rules.parse_standard_address(path)
        }
        for key, paths in rules.group_by(
            {*old_mtimes, *new_mtimes},
            lambda path: rules.parse_standard_address(path)[:2],
        ).items():
            change_counts = [
                sum(path not in snapshot for path in paths)
                for snapshot in (old_mtimes, new_mtimes)
            ]
            change_counts.append(
                sum(
                    old_mtimes[path] != new_mtimes[path]
                    for path in paths
                    if path in old_mtimes and path in new_mtimes
                )
            )
            yield scan_no, *key, *change_counts, any(change_counts)
        old_mtimes = new_mtimes
