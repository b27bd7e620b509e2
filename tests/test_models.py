"""Tests that models beat simple baselines on held-out data and handle sparse or empty input."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake import Database, OutputTable
from lendlake.plans.models.forecast import forecast_library_loans
from lendlake.plans.models.genres import predict_book_genre
from lendlake.plans.models.recommendations import recommend_books
from lendlake.plans.models.retention import predict_member_return
from lendlake.plans.models.segments import segment_members
from tests.support.compare import query, collect_rows

MEMBER_LOANS = """
    book_loans JOIN users USING (user_id)
    JOIN book_instances USING (instance_id) JOIN books USING (book_id)
"""
DAY = date(2023, 6, 1)


def get_books_read(source: str, date_filter: str) -> dict[int, set[int]]:
    sql = f"SELECT user_id, list(book_id) FROM {MEMBER_LOANS} WHERE loan_date {date_filter} GROUP BY ALL"
    return {user: set(books) for user, books in collect_rows(query(source, sql))}


def validate_recommendations(
    recommendations, history: dict[int, set[int]]
) -> dict[int, set[int]]:
    """Validate recommendation count, order and novelty, and return each member's book IDs."""
    rows_by_user = defaultdict(list)
    for user, *entry in sorted(collect_rows(recommendations)):
        rows_by_user[user].append(entry)
    catalogue = set().union(*history.values())
    assert rows_by_user.keys() == {
        user for user, books in history.items() if books != catalogue
    }
    for user, entries in rows_by_user.items():
        ranks, books, scores = zip(*entries)
        assert ranks == tuple(
            range(1, min(10, len(catalogue) - len(history[user])) + 1)
        )
        assert len((set(books) & catalogue) - history[user]) == len(books)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        user: {book for _, book, _ in entries} for user, entries in rows_by_user.items()
    }


def loans_before(spark, source: str, cutoff_date: date) -> Database:
    db = Database(spark, source)
    return db.with_tables(
        book_loans=db["book_loans"].filter(F.col("loan_date") < cutoff_date)
    )


def test_recommendations_beat_popularity_baseline_on_hit_rate_and_coverage(
    spark, sample, output
):
    history = get_books_read(sample, "< '2023-07-01'")
    held_out = get_books_read(sample, ">= '2023-07-01'")
    recommend_books(spark, sample, output)
    recommended = validate_recommendations(
        OutputTable(spark, f"{output}/recommendations").read(), history
    )
    reader_counts = Counter(book for books in history.values() for book in books)
    popular_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    eval_users = history.keys() & held_out.keys()
    baseline = {
        user: set(
            islice((book for book in popular_books if book not in history[user]), 10)
        )
        for user in eval_users
    }

    def count_hits(books_by_user) -> int:
        return sum(bool(books_by_user[user] & held_out[user]) for user in eval_users)

    def count_distinct_books(books_by_user) -> int:
        return len(set().union(*(books_by_user[user] for user in eval_users)))

    assert count_hits(recommended) >= count_hits(baseline)
    assert count_distinct_books(recommended) >= 3 * count_distinct_books(baseline)


def test_recommends_remaining_books_when_few_are_unread(spark, awkward):
    recommended = validate_recommendations(
        recommend_books(spark, awkward), get_books_read(awkward, "< '2023-07-01'")
    )
    assert min(map(len, recommended.values())) < 10


def test_predicts_held_out_genres_from_titles(spark, sample):
    sql = """
        SELECT found.*, book_type_id, lower(nfc_normalize(title)) AS title,
               CASE WHEN type_name IS NULL THEN 'unlabelled'
                    WHEN book_id % 5 = 0 THEN 'test' ELSE 'train' END AS expected_role
        FROM books LEFT JOIN found USING (book_id) LEFT JOIN book_types USING (book_type_id)
    """
    books = query(
        sample, sql, found=predict_book_genre(spark, sample).toArrow()
    ).to_pandas()
    assert (books.role == books.expected_role).all()
    assert books.confidence.between(0, 1).all()
    assert (books.groupby("title").predicted_type_id.nunique() == 1).all()
    held_out = books[books.role == "test"]
    accuracy = (held_out.predicted_type_id == held_out.book_type_id).mean()
    assert accuracy >= held_out.book_type_id.value_counts(normalize=True).max() + 0.25


def test_only_genres_seen_in_training_are_predicted(spark, export):
    genres = [(4, "Biography"), (2, "Art Book")]
    held_out = (5, "Colours", DAY, 2)
    untrained_df = predict_book_genre(
        spark, export(book_types=genres, books=[held_out])
    )
    assert collect_rows(untrained_df) == [(5, "test", None, None)]
    untitled = (1, "", DAY, 4)
    trained_df = predict_book_genre(
        spark, export(book_types=genres, books=[held_out, untitled])
    )
    assert sorted(collect_rows(trained_df)) == [
        (1, "train", 4, 1.0),
        (5, "test", 4, 1.0),
    ]


def test_forecast_beats_prior_year_mean_without_data_leakage(spark, sample):
    sql = """
        WITH loans AS (SELECT * FROM book_loans JOIN book_instances USING (instance_id))
        SELECT found.*, blind.forecast_loans AS blind_forecast,
               (SELECT count(*) FROM loans
                WHERE library_id = found.library_id AND loan_date = calendar_date) AS truth,
               (SELECT count(*) / 364 FROM loans WHERE library_id = found.library_id
                AND DATE '2023-10-01' - loan_date BETWEEN 1 AND 364) AS baseline
        FROM found JOIN blind USING (library_id, calendar_date)
    """
    full_result = forecast_library_loans(spark, sample).toArrow()
    cutoff_result = forecast_library_loans(
        spark, loans_before(spark, sample, date(2023, 10, 1))
    ).toArrow()
    forecasts = query(sample, sql, found=full_result, blind=cutoff_result).to_pandas()
    assert len(forecasts) == 92 * query(sample, "FROM libraries").num_rows
    assert (forecasts.actual_loans == forecasts.truth).all()
    assert (forecasts.forecast_loans >= 0).all()
    assert np.allclose(forecasts.forecast_loans, forecasts.blind_forecast)
    model_sse = ((forecasts.forecast_loans - forecasts.truth) ** 2).sum()
    baseline_sse = ((forecasts.baseline - forecasts.truth) ** 2).sum()
    assert model_sse <= 0.95 * baseline_sse


def test_forecast_is_zero_for_library_without_history(spark, export):
    source = export(
        libraries=[(1, "Old", 0, 1), (2, "New", 0, 1)],
        book_instances=[(1, None, 1, "a"), (2, None, 2, "b")],
        book_loans=[(1, 1, None, DAY, DAY), (2, 2, None, date(2023, 10, 1), DAY)],
    )
    totals_df = (
        forecast_library_loans(spark, source)
        .groupBy("library_id")
        .sum("forecast_loans")
    )
    forecasts = dict(totals_df.collect())
    assert 0 < forecasts[1] < 3
    assert forecasts[2] == 0


def test_segments_are_compact_and_members_are_assigned_to_nearest_centroid(
    spark, sample
):
    share_exprs = ", ".join(
        f"avg((book_type_id = {genre})::INTEGER)" for genre in range(1, 6)
    )
    sql = f"""
        FROM found FULL JOIN (
            SELECT user_id, count(*) AS loans, [{share_exprs}] AS profile
            FROM {MEMBER_LOANS} JOIN book_types USING (book_type_id) GROUP BY user_id
        ) USING (user_id)
    """
    members = query(
        sample, sql, found=segment_members(spark, sample).toArrow()
    ).to_pandas()
    assert (members.loan_count == members.loans).all()
    assert set(members.segment) == set(range(6))
    profiles = np.stack(members.profile)
    segments = members.segment.to_numpy()
    centroids = np.stack(
        [profiles[segments == segment].mean(0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(members)), segments]
    assert np.allclose(assigned_distances, members.distance)
    assert (assigned_distances <= distances.min(1) + 1e-9).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 0.3 * (
        (profiles - profiles.mean(0)) ** 2
    ).sum()


def test_one_segment_per_profile_when_there_are_few_distinct_profiles(spark, export):
    loans = [(1, 1), (1, 2), (1, 2), (2, 3), (1, 4), (2, 4)]
    source = export(
        book_types=[(1, "Reading Material"), (2, "Art Book")],
        books=[(key, "Title", DAY, key) for key in (1, 2)],
        book_instances=[(key, key, None, "c") for key in (1, 2)],
        users=[(key, "Reader") for key in (1, 2, 3, 4)],
        book_loans=[
            (key, copy, user, DAY, DAY) for key, (copy, user) in enumerate(loans)
        ],
    )
    _, _, segments, distances = zip(
        *sorted(collect_rows(segment_members(spark, source)))
    )
    assert segments[0] == segments[1] and set(segments) == {0, 1, 2}
    assert set(distances) == {0.0}


def test_retention_model_ranks_returning_members_higher_without_data_leakage(
    spark, sample
):
    sql = """
        SELECT found.*, blind.return_probability AS blind_probability, truth
        FROM found JOIN blind USING (user_id) FULL JOIN (
            SELECT user_id, bool_or(loan_date BETWEEN '2023-07-01' AND '2023-12-31') AS truth
            FROM book_loans JOIN users USING (user_id)
            GROUP BY user_id HAVING min(loan_date) < '2023-07-01'
        ) USING (user_id)
    """
    full_result = predict_member_return(spark, sample).toArrow()
    cutoff_result = predict_member_return(
        spark, loans_before(spark, sample, date(2023, 7, 1))
    ).toArrow()
    members = query(sample, sql, found=full_result, blind=cutoff_result).to_pandas()
    returned = members.returned
    probability = members.return_probability
    assert (returned == members.truth).all()
    assert np.allclose(probability, members.blind_probability, atol=1e-6)
    positives = returned.sum()
    negatives = (~returned).sum()
    roc_auc = (probability.rank()[returned].mean() - (positives + 1) / 2) / negatives
    assert roc_auc >= 0.8
    assert ((probability - returned) ** 2).mean() < returned.var(ddof=0)


def test_retention_model_handles_single_class_or_empty_training_data(spark, export):
    for day in (DAY, date(2020, 1, 1)):
        source = export(users=[(1, "Ana")], book_loans=[(1, None, 1, day, day)])
        [member] = predict_member_return(spark, source).collect()
        assert 0 <= member.return_probability <= 1


@pytest.mark.parametrize(
    "job",
    [
        recommend_books,
        predict_book_genre,
        forecast_library_loans,
        segment_members,
        predict_member_return,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize(
    ("loans_by_days_ago", "rate"),
    [([20] * 56, 20), ([20] * 364 + [10] * 364, 40), ([40] * 364 + [20] * 182, 80)],
    ids=["young branch", "doubled", "doubled, under two years old"],
)
def test_forecast_tracks_library_loan_rate_and_growth(
    spark, export, loans_by_days_ago, rate
):
    forecast_start = date(2023, 10, 1).toordinal()
    loans = [
        (1, days_ago)
        for days_ago, count in enumerate(loans_by_days_ago, 1)
        for _ in range(count)
    ]
    source = export(
        libraries=[(1, "Busy", 0, 1), (2, "Old and idle", 0, 1)],
        book_instances=[(1, None, 1, "a"), (2, None, 2, "b")],
        book_loans=[
            (key, copy, None, date.fromordinal(forecast_start - days_ago), DAY)
            for key, (copy, days_ago) in enumerate([*loans, (2, 1500)])
        ],
    )
    forecast = forecast_library_loans(spark, source).filter("library_id = 1").toArrow()
    assert forecast["forecast_loans"].to_numpy() == pytest.approx(rate, rel=0.1)
