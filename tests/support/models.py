"""Row-by-row reference implementations of the business rules in plain Python."""

import re
from collections import Counter, defaultdict
from datetime import date, time

from lendlake.sources.schemas import STAGING_TARGETS, TABLES, ColumnSpec
from tests.support.exports import read_rows


def distinct(source: str, name: str, key: str) -> list[dict]:
    by_key = {row[key]: row for row in read_rows(source, name)}
    return [by_key[value] for value in sorted(by_key)]


def read_keys(source: str, name: str) -> set[int]:
    return {row[TABLES[name].key] for row in read_rows(source, name)}


def group_loans_by(source: str, key: str) -> dict[int, list[dict]]:
    loans = defaultdict(list)
    for loan in read_rows(source, "book_loans"):
        loans[loan[key]].append(loan)
    return loans


def get_request_error(
    request: dict, copy_ids: set[int], user_ids: set[int]
) -> str | None:
    if None in (request["loan_date"], request["due_date"]):
        return "missing_value"
    if request["due_date"] < request["loan_date"]:
        return "bad_dates"
    for key, valid_ids in (("instance_id", copy_ids), ("user_id", user_ids)):
        if request[key] is not None and request[key] not in valid_ids:
            return "unknown_reference"
    return None


def reference_admit_loans(source: str, limit: int) -> list[tuple]:
    copy_ids = read_keys(source, "book_instances")
    user_ids = read_keys(source, "users")
    loan_counts = Counter(loan["user_id"] for loan in read_rows(source, "book_loans"))
    last_id = max(read_keys(source, "book_loans"), default=0)
    decisions = []
    for request in distinct(source, "loan_requests", "request_id"):
        user_id = request["user_id"]
        at_limit = user_id is not None and loan_counts[user_id] >= limit
        status = get_request_error(request, copy_ids, user_ids) or (
            "over_limit" if at_limit else "accepted"
        )
        loan_id = None
        if status == "accepted":
            loan_counts[user_id] += 1
            loan_id = last_id = last_id + 1
        decisions.append((request["request_id"], user_id, status, loan_id))
    return decisions


def reference_admit_by_open_loans(source: str, limit: int) -> list[tuple]:
    copy_ids = read_keys(source, "book_instances")
    user_ids = read_keys(source, "users")
    loans = group_loans_by(source, "user_id")
    requests = distinct(source, "loan_requests", "request_id")
    decisions = []
    for request in sorted(requests, key=lambda row: row["loan_date"] or date.min):
        user_id, day = request["user_id"], request["loan_date"]
        status = get_request_error(request, copy_ids, user_ids) or "accepted"
        if status == "accepted" and user_id is not None:
            if (
                sum(
                    loan["loan_date"] <= day <= loan["due_date"]
                    for loan in loans[user_id]
                )
                >= limit
            ):
                status = "over_limit"
            else:
                loans[user_id].append(request)
        decisions.append((request["request_id"], user_id, status))
    return decisions


def reference_admit_free_copy(source: str) -> list[tuple]:
    copy_ids = read_keys(source, "book_instances")
    loans = group_loans_by(source, "instance_id")
    decisions = []
    for request in distinct(source, "loan_requests", "request_id"):
        copy_id, start, end = (
            request["instance_id"],
            request["loan_date"],
            request["due_date"],
        )
        if None in (start, end) or end < start or copy_id not in copy_ids:
            status = "invalid"
        elif any(
            max(start, loan["loan_date"]) <= min(end, loan["due_date"])
            for loan in loans[copy_id]
        ):
            status = "copy_out"
        else:
            status = "accepted"
            loans[copy_id].append(request)
        decisions.append((request["request_id"], copy_id, status))
    return decisions


def reference_insert_rows(source: str) -> tuple[list[tuple], dict[str, list[tuple]]]:
    """Return the decision for each staged row and the rows inserted into each table."""
    staged = distinct(source, "staged_rows", "row_id")
    keys = {name: read_keys(source, name) for name in STAGING_TARGETS}
    inserted = {name: [] for name in STAGING_TARGETS}
    decisions = [
        (row["row_id"], row["table_name"], "unknown_table", None)
        for row in staged
        if row["table_name"] not in STAGING_TARGETS
    ]
    for name in STAGING_TARGETS:
        table = TABLES[name]
        rows = [row for row in staged if row["table_name"] == name]
        for row in sorted(rows, key=lambda row: row[table.key] is None):
            key = row[table.key]
            status = _insert_status(row, keys)
            if status == "accepted":
                key = max(keys[name], default=0) + 1 if key is None else key
                keys[name].add(key)
                inserted[name].append(
                    (key, *(_parse_value(row, column) for column in table.values))
                )
            decisions.append((row["row_id"], name, status, key))
    return decisions, inserted


def _insert_status(row: dict, keys: dict[str, set[int]]) -> str:
    table = TABLES[row["table_name"]]
    non_null = [(c, row[c.name]) for c in table.values if row[c.name] is not None]
    violations = {
        "bad_literal": (_parse_value(row, column) is None for column, _ in non_null),
        "too_long": (
            c.max_length and len(text.rstrip(" ")) > c.max_length
            for c, text in non_null
        ),
        "missing_value": (
            column.required and row[column.name] is None for column in table.values
        ),
        "bad_value": (
            c.allowed and text.upper() not in c.allowed for c, text in non_null
        ),
        "unknown_reference": (
            c.parent and key not in keys[c.parent] for c, key in non_null
        ),
        "duplicate_key": [row[table.key] in keys[table.name]],
    }
    return next(
        (status for status, flags in violations.items() if any(flags)), "accepted"
    )


def _parse_value(row: dict, column: ColumnSpec):
    value = row[column.name]
    if column.literal is None:
        return value[: column.max_length] if isinstance(value, str) else value
    pattern = (
        r"(\d{4})-(\d\d)-(\d\d)"
        if column.literal == "date"
        else r"(\d\d):(\d\d):(\d\d)"
    )
    match = re.fullmatch(pattern, value.strip(" "), re.ASCII)
    if match is None:
        return None
    parts = [int(part) for part in match.groups()]
    try:
        if column.literal == "date":
            return date(*parts)
        parsed_time = time(*parts)
    except ValueError:
        return None
    return parsed_time.hour * 3600 + parsed_time.minute * 60 + parsed_time.second
