"""Check that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations, product

import pytest

from lendlake.plans.estimates import readers
from lendlake.plans.estimates.books import approx_frequent_books
from lendlake.plans.estimates.debts import approx_debt_quantiles
from tests.support.compare import query, collect_rows

COPY_LOANS = "book_loans JOIN book_instances USING (instance_id)"
BOOK_LOANS = f"{COPY_LOANS} JOIN books USING (book_id)"
LIBRARY_LOANS = f"{COPY_LOANS} JOIN libraries USING (library_id)"


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(result) -> dict:
    return {row[:-1]: row[-1] for row in collect_rows(result)}


def assert_errors_small(
    errors: list[tuple[int, int]], p99_rtol: float, max_rtol: float
) -> None:
    """Check ``(error, baseline)`` pairs against relative tolerances with small absolute floors."""
    outlier_count = sum(
        abs(error) > max(p99_rtol * baseline, 2) for error, baseline in errors
    )
    assert outlier_count <= 0.01 * len(errors)
    assert all(abs(error) <= max(max_rtol * baseline, 5) for error, baseline in errors)


def assert_counts_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    assert all((estimates[key] == 0) == (count == 0) for key, count in exact.items())
    errors = [(estimates[key] - count, count) for key, count in exact.items()]
    assert_errors_small(errors, 0.05, 0.1)


def test_readers_per_title(spark, source):
    exact_sql = f"SELECT title, count(*), count(DISTINCT user_id) FROM {BOOK_LOANS} GROUP BY ALL"
    estimates_df = readers.approx_readers_per_title(spark, source)
    assert_counts_close(
        index_by_key(estimates_df), index_by_key(query(source, exact_sql))
    )


def test_reader_rollup(spark, source):
    exact_sql = f"""
        SELECT CASE grouping(library_id, y, m)
                   WHEN 0 THEN 'library_month' WHEN 1 THEN 'library_year' WHEN 5 THEN 'year'
                   ELSE 'all'
               END,
               library_id, y, m, count(DISTINCT user_id)
        FROM (SELECT *, year(loan_date) AS y, month(loan_date) AS m FROM {LIBRARY_LOANS})
        GROUP BY GROUPING SETS ((library_id, y, m), (library_id, y), (y), ())
        HAVING count(user_id) > 0
    """
    estimates_df = readers.approx_reader_rollup(spark, source)
    assert_counts_close(
        index_by_key(estimates_df), index_by_key(query(source, exact_sql))
    )


def test_reader_overlap(spark, source):
    members_sql = f"""
        SELECT library_id, list(user_id) FROM {LIBRARY_LOANS} WHERE user_id IS NOT NULL GROUP BY ALL
    """
    members = {
        library: set(users)
        for library, users in collect_rows(query(source, members_sql))
    }
    pairs = collect_rows(readers.approx_library_reader_overlap(spark, source))
    assert sorted(pair[:2] for pair in pairs) == list(combinations(sorted(members), 2))
    errors = []
    for left, right, approx_union, approx_overlap in pairs:
        assert 0 <= approx_overlap <= approx_union
        union = len(members[left] | members[right])
        overlap = len(members[left] & members[right])
        errors.append(
            (max(abs(approx_union - union), abs(approx_overlap - overlap)), union)
        )
    assert_errors_small(errors, 0.03, 0.1)


def test_debt_quantiles(spark, source):
    exact_sql = f"""
        SELECT library_id, list(debt ORDER BY debt) FROM (
            SELECT library_id, user_id, 40 * sum(DATE '2023-12-15' - due_date)::BIGINT AS debt
            FROM {LIBRARY_LOANS} JOIN users USING (user_id)
            WHERE due_date < DATE '2023-12-15' GROUP BY ALL
        ) GROUP BY ALL
    """
    debts = dict(collect_rows(query(source, exact_sql)))
    quantiles = collect_rows(approx_debt_quantiles(spark, source))
    assert sorted(row[:2] for row in quantiles) == sorted(product(debts, (50, 90, 99)))
    for library, pct, debtor_count, debt in quantiles:
        assert debtor_count == len(debts[library])
        assert debt in debts[library]
        assert 100 * bisect_left(debts[library], debt) <= (pct + 0.5) * debtor_count
        assert 100 * bisect_right(debts[library], debt) >= (pct - 0.5) * debtor_count


@pytest.mark.parametrize("min_share", [0.0005, 0.03])
def test_frequent_books(spark, source, min_share):
    exact_sql = f"""
        SELECT y, book_id, (sum(loans) OVER (PARTITION BY y))::BIGINT, loans
        FROM (SELECT year(loan_date) y, book_id, count(*) loans FROM {BOOK_LOANS} GROUP BY ALL)
    """
    counts = index_by_key(query(source, exact_sql))
    estimates = index_by_key(approx_frequent_books(spark, source, min_share=min_share))
    assert {
        key for key, count in counts.items() if count >= min_share * key[2]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        error_bound = min_share / 2 * key[2]
        assert error_bound <= counts[key] <= estimate <= counts[key] + error_bound
