"""Tests of job output against hand-calculated results for a small library chain."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lendlake import Database
from lendlake.jobs import all_jobs
from tests.support.compare import assert_same_rows
from tests.support.exports import write_export

JULY = date(2023, 7, 3)
SATURDAY = date(2023, 12, 2)
MONDAY = date(2023, 12, 4)
TODAY = date(2023, 12, 15)
YESTERDAY = date(2023, 12, 14)
BORN = date(1970, 1, 1)
NOON = datetime(2024, 1, 8, 12)

TABLES = {
    "countries": [
        (*id_name, 1, Decimal(1)) for id_name in enumerate(["Alba", "Alba", "Bria"], 1)
    ],
    "book_types": [(1, "Reading Material"), (2, "Comic")],
    "libraries": [
        (1, "Quay", 0, 1),
        (2, "Quay", 0, 1),
        (3, "Hill", 0, 1),
        (4, "Attic", 0, 1),
    ],
    "users": [(1, "Ana"), (2, "Ivo")],
    "authors": [(1, "Eva", "Car", BORN, 1, None), (2, "Jan", "Vuk", BORN, 3, None)],
    "books": [
        (1, "Atoms", date(2019, 1, 1), 1),
        (2, "Atoms", date(2023, 1, 1), 2),
        (3, "Birds", date(2018, 12, 31), 1),
    ],
    "authorship": [
        (1, 1, 1, None),
        (2, 1, 1, None),
        (3, 2, 2, "Editor"),
        (4, 2, 3, "Co-author"),
    ],
    "book_instances": [(1, 1, 1, "a"), (2, 2, 2, "b"), (3, 3, 3, "c")],
    "book_loans": [
        (1, 1, 1, MONDAY, TODAY),
        (2, 1, 1, MONDAY, TODAY),
        (3, 1, 1, JULY, YESTERDAY),
        (4, 2, 1, SATURDAY, TODAY),
        (5, 2, 2, MONDAY, SATURDAY),
        (6, 2, None, MONDAY, MONDAY),
    ],
    "loan_requests": [
        (1, NOON, 1, 1, TODAY, YESTERDAY),
        *((request_id, NOON, 1, 2, TODAY, TODAY) for request_id in (2, 2, 3, 4)),
        (5, NOON, 1, None, TODAY, TODAY),
    ],
    "staged_rows": [
        {"row_id": 1, "table_name": "users", "user_id": 1, "user_name": ""},
        {"row_id": 2, "table_name": "users", "user_id": 1},
        {"row_id": 3, "table_name": "genders", "gender_name": "male "},
    ],
}

EXPECTED = {
    "top_libraries": [("Quay", 2), ("Hill", 1), ("Attic", 0)],
    "readers_per_title": [("Atoms", 2)],
    "authors_published_between": [("Eva Car",)],
    "author_genre_loans": [
        (1, "Eva Car", "Reading Material", 6),
        (2, "Jan Vuk", "Comic", 3),
        (2, "Jan Vuk", "Reading Material", 0),
    ],
    "high_demand_titles": [("Atoms", 3)],
    "average_loans_by_country": [("Alba", 2.0), ("Bria", 2.0)],
    "check_not_null": [("users", 2, "user_name")],
    "check_primary_key": [
        *(
            ("users", row_id, rule, 1)
            for row_id in (1, 2)
            for rule in ("key_stored", "key_repeated")
        ),
        ("genders", 3, "null_key", None),
    ],
    "check_domain": [
        ("stored", "book_types", 2, "Comic"),
        ("stored", "authorship", 3, "Editor"),
        ("staged", "genders", 3, "male "),
    ],
    "check_loan_dates": [
        ("book_loans", 5, MONDAY, SATURDAY),
        ("loan_requests", 1, TODAY, YESTERDAY),
    ],
    "enforce_loan_limit": [
        (1, 1, 4, False),
        (2, 2, 1, True),
        (3, 2, 2, True),
        (4, 2, 3, False),
        (5, None, 0, True),
    ],
    "late_fee_rates": [
        (1, True, 50, 40),
        (2, True, 50, 40),
        (3, True, 30, 30),
        (4, False, 20, 20),
        (5, False, 40, 40),
        (6, False, 40, 40),
    ],
    "repeated_entries": [("book_loans", 2, 1), ("authorship", 2, 1)],
    "members_over_limit": [(1, 4, 4, SATURDAY)],
    "member_home_libraries": [(1, 1, 3, 0.75, 2), (2, 2, 1, 1.0, 1)],
}
ARGUMENTS = {"high_demand_titles": {"min_loans": 3}}


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> Database:
    return Database(spark, write_export(tmp_path_factory.mktemp("chain"), **TABLES))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_result(spark, chain, name):
    assert_same_rows(
        all_jobs()[name](spark, chain, **ARGUMENTS.get(name, {})), EXPECTED[name]
    )
