import datetime as dt

from tests.brute_force import rules


def _parse_events(tables):
    for row in sorted(tables.notifications, key=lambda row: row.arrival_no):
        event = rules.parse_json_object(row.payload)
        if event is not None:
            event |= (
                event["metaData"] if isinstance(event.get("metaData"), dict) else {}
            )
            field_names = (
                "id",
                "type",
                "timestamp",
                "dataset",
                "seriesMember",
                "distribution",
            )
            yield row, [rules.as_text(event.get(name)) for name in field_names]


def group_changes_by_identity(tables):
    changes = [
        (row, fields)
        for row, fields in _parse_events(tables)
        if fields[1] != "HeartBeatNotification"
    ]
    return rules.group_by(changes, lambda event: (event[0].catalog_id, *event[1][:3]))


def listen_to_events(tables):
    for (row, fields), *_ in group_changes_by_identity(tables).values():
        yield row.arrival_no, row.catalog_id, *fields


def dataset_change_state(tables):
    unique_events = []
    for (
        catalog_id,
        _,
        event_type,
        raw_timestamp,
    ), arrivals in group_changes_by_identity(tables).items():
        event_at = (
            rules.try_cast(raw_timestamp[:-1], "Timestamp")
            if raw_timestamp and raw_timestamp.endswith("Z")
            else None
        )
        valid_arrivals = [
            (row, fields)
            for row, fields in arrivals
            if event_at and fields[3] is not None
        ]
        unique_events += [
            (catalog_id, fields[3], event_at, row.arrival_no, event_type, fields[4])
            for row, fields in valid_arrivals[:1]
        ]
    for key, events in rules.group_by(unique_events, lambda event: event[:2]).items():
        event_at, _, event_type, member_id = max(events)[2:]
        yield *key, len(events), event_at, event_type, member_id


def event_driven_download(tables):
    first_arrivals = {}
    subscribed = rules.subscribed(tables)
    verified_ids = rules.get_verified_file_ids(tables)
    for row, fields in _parse_events(tables):
        if fields[1] == "DistributionAdded":
            first_arrivals.setdefault((row.catalog_id, *fields[3:]), row.arrival_no)
    for file in tables.distribution_files:
        if (address := rules.address(file)) in first_arrivals and address[
            :2
        ] in subscribed:
            yield file.file_id, *address, first_arrivals[address], (
                "written" if file.file_id in verified_ids else "failed"
            )


def resume_after_event(tables):
    for catalog_id, events in rules.group_by(
        _parse_events(tables), lambda event: event[0].catalog_id
    ).items():
        seen_ids = [
            fields[0]
            for row, fields in events
            if fields[0] is not None and row.received_at < dt.datetime(2025, 5, 1)
        ]
        resume_index = (
            [fields[0] for _, fields in events].index(seen_ids[-1]) + 1
            if seen_ids
            else 0
        )
        for row, fields in events[resume_index:]:
            if fields[1] != "HeartBeatNotification":
                yield row.arrival_no, catalog_id, (
                    seen_ids[-1] if seen_ids else None
                ), *fields[:4]


def flatten_event_fields(tables):
    for row in tables.notifications:
        for leaf in rules.flatten_json(rules.parse_json_object(row.payload) or {}):
            yield row.arrival_no, *leaf
