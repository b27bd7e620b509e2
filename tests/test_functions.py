"""Test column expressions on hand-picked values. Malformed strings are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F

from lendlake.functions import dates, literals, names, tariff, text


def assert_expression_results(
    spark, expression, data_type: str, expected: dict
) -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", expression(F.col("value"))).collect()) == expected


def test_tariff_at_summer_and_weekend_boundaries(spark):
    def build_fee_array(day):
        reading_fee, other_fee = (
            tariff.daily_fee(day, F.lit(flag)) for flag in (True, False)
        )
        return F.array(reading_fee, other_fee, tariff.standard_fee(day))

    expected = {
        date(2024, 5, 31): [50, 40, 40],
        date(2024, 6, 1): [20, 20, 20],
        date(2024, 6, 3): [30, 30, 30],
        date(2024, 9, 29): [20, 20, 20],
        date(2024, 9, 30): [30, 30, 30],
        date(2024, 10, 1): [50, 40, 40],
        date(2024, 10, 5): [50, 20, 20],
    }
    assert_expression_results(spark, build_fee_array, "date", expected)


def test_parse_date_accepts_only_complete_valid_dates(spark):
    valid = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    out_of_range = ["2023-02-29", "0000-01-01"]
    invalid = [
        *out_of_range,
        "2024",
        "2024-1-5",
        "2024-01-05T10",
        "2024-01-05\n",
        "",
        None,
    ]
    assert_expression_results(
        spark, literals.parse_date, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_time_accepts_only_complete_valid_times(spark):
    valid = {"00:00:00": 0, " 23:59:59": 86399, "08:09:08": 29348}
    invalid = [
        "24:00:00",
        "8:00:00",
        "08:00",
        "08:00:60",
        "０８:00:00",
        "closed",
        "",
        None,
    ]
    assert_expression_results(
        spark, literals.parse_time, "string", valid | dict.fromkeys(invalid)
    )


def test_length_counts_code_points_without_trailing_spaces(spark):
    assert_expression_results(
        spark,
        text.text_length,
        "string",
        {"𝔄ž": 2, " a  ": 2, "a\t": 2, "z\u030c": 2, "  ": 0},
    )


def test_fold_title_normalises_case_unicode_and_whitespace_but_keeps_accents(spark):
    expected = {
        " Z\u030cUTI\t\r\n put ": "žuti put",
        "Zuti put": "zuti put",
        None: None,
    }
    assert_expression_results(spark, text.fold_title, "string", expected)


def test_tokenisation_ignores_punctuation(spark):
    expected = {"Ana's Z\u030caba, 2": ["ana", "s", "žaba", "2"], "?!": []}
    assert_expression_results(spark, text.words, "string", expected)


def test_names_split_at_the_first_space(spark):
    def split_name(name):
        return F.array(
            names.first_word(name), names.after_first_word(name), names.initial(name)
        )

    expected = {
        "  𝔄na   de  la Cruz ": ["𝔄na", "de  la Cruz", "𝔄"],
        "a\tb": ["a\tb", "", "a"],
        " ": ["", "", ""],
    }
    assert_expression_results(spark, split_name, "string", expected)


def test_gender_labels(spark):
    assert_expression_results(
        spark,
        names.gender_label,
        "long",
        {0: "NEPOZNATO", 1: "MUŠKI", 2: "ŽENSKI", 9: "OSTALO"},
    )


def test_wall_clock_times_ignore_daylight_saving(spark):
    dst_gap = datetime(2024, 3, 31, 2, 30, 0, 7)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    assert_expression_results(
        spark, dates.hour_start, "timestamp_ntz", {dst_gap: datetime(2024, 3, 31, 2)}
    )
    expected = {dst_gap: 1711852200_000007, pre_epoch: -999_995}
    assert_expression_results(spark, dates.wall_clock_micros, "timestamp_ntz", expected)
