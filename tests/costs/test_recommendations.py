"""Test list-based recommendations and the row-based fallback for members with too many books."""

import random
from datetime import date

from lendlake.plans.models import recommendations
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.costs import plans_written


def test_list_based_recommendations_match_row_based_fallback(
    spark, export, monkeypatch
):
    rng, day = random.Random(2), date(2023, 1, 1)
    loans = [
        (book, member)
        for member in range(60)
        for book in rng.sample(range(member % 2, 40, 2), rng.randint(3, 18))
    ]
    source = export(
        users=[(member, "Reader") for member in range(60)],
        books=[(book, "Title", day, None) for book in range(40)],
        book_instances=[(book, book, None, "c") for book in range(40)],
        book_loans=[
            (loan_id, book, member, day, day)
            for loan_id, (book, member) in enumerate(loans)
        ],
    )
    with plans_written() as plans:
        list_based_result = collect_rows(recommendations.recommend_books(spark, source))
    assert "hashpartitioning(user_id" not in plans[-1]
    assert len(list_based_result) == 600

    monkeypatch.setattr(recommendations, "_LIST_LENGTH", 15)
    assert_same_rows(recommendations.recommend_books(spark, source), list_based_result)
