"""Generate a small random database of edge cases.

All names and titles are synthetic, and malformed values are intentional.
"""

import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from lendlake.policy import REPORT_DATE
from lendlake.sources.schemas import STAGING_TARGETS, TABLES

_FIRST_NAMES = [
    "Ana",
    "ana",
    "A na",
    "Željko",
    "Z\u030celjko",
    " 𝔄da",
    "",
    "  ",
    "Ana Marija",
]
_SURNAMES = [*"Babić Babic Babi Bab Xabi abić Car Čar C𝔄r Cra X Y".split(), " "]
_TITLES = [
    "Žuti put",
    "Žuti  put\n",
    "ŽUTI\tPUT",
    "Zuti put",
    "",
    " ",
    'O\'Neil "x"',
    "𝔄" * 255,
]
_ROLES = [
    "Main author",
    "MAIN AUTHOR",
    "co-author",
    "Main author ",
    "Editor",
    "",
    None,
    "x" * 21,
]
_GOOD_DATES = [
    "2020-02-29",
    " 1999-12-31  ",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2019-01-01",
]
_BAD_DATES = [
    "2021-02-29",
    "0000-01-01",
    "2020-1-1",
    "2020-01-01\n",
    "٢٠٢٠-٠١-٠١",
    "+2020-01-01",
    "",
]
_GOOD_TIMES = ["00:00:00", " 23:59:59 ", "08:30:00"]
_BAD_TIMES = [
    "24:00:00",
    "8:30:00",
    "08:60:00",
    "08:30",
    "08:30:00.5",
    "\t08:30:00",
    "",
]
# Includes the wall-clock hours that daylight saving skips and repeats in Central Europe.
_TIMESTAMPS = [
    datetime(2024, 3, 31, 1, 50),
    datetime(2024, 5, 31, 23, 40),
    datetime(2024, 9, 30, 23, 30),
    datetime(2024, 10, 27, 1, 50),
    datetime(2024, 11, 4, 7, 30),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        sizes = {
            "countries": 6,
            "libraries": 6,
            "users": 40,
            "authors": 60,
            "books": 40,
        }
        sizes |= {"authorship": 330, "book_instances": 70, "book_loans": 700}
        self.keys = {name: self._ids(size) for name, size in sizes.items()}
        self.keys |= {"genders": [0, 1, 2, 9, 7], "book_types": [1, 2, 3, 4, 5, 6, 7]}

    def tables(self) -> dict[str, list]:
        salary = Decimal("1234.57")
        user_names = [*_FIRST_NAMES, " Ivo  de  la Car ", "a\tb", "Eva Horvat"]
        factories = {
            "countries": lambda: (
                self._text(["Alba", "Alba", "alba", "Borea"]),
                5,
                salary,
            ),
            "libraries": lambda: (
                self._text(["North", "North", "South", "west"]),
                *self._hours(),
            ),
            "users": lambda: (self._text(user_names),),
            "authors": self._author,
            "books": lambda: (
                self._title(),
                self._published(),
                self._key_of("book_types"),
            ),
            "authorship": self._credit,
            "book_instances": lambda: (
                self._key_of("books"),
                self._key_of("libraries"),
                self._text(["C1", ""], 20),
            ),
            "book_loans": lambda: (
                self._key_of("book_instances", 55),
                self._key_of("users", 14),
                *self._period(),
            ),
        }
        tables = {
            name: [(key, *fn()) for key in self.keys[name]]
            for name, fn in factories.items()
        }
        genders = ["Not Known", "male", "FEMALE", "Not Applicable", "Other"]
        genres = [
            "Reading Material",
            "Art Book",
            "Science Book",
            "Biography",
            "Professional Book",
        ]
        return tables | {
            "genders": list(zip(self.keys["genders"], genders)),
            "book_types": list(
                zip(self.keys["book_types"], [*genres, "Science Book", "Comic"])
            ),
            "loan_requests": self._delivered(
                [self._request(key) for key in self._ids(400)]
            ),
            "staged_rows": self._delivered(
                [self._staged_row(key) for key in self._ids(700)]
            ),
        }

    def _ids(self, count: int) -> list[int]:
        """Sample positive and negative IDs from widely spaced ranges that cross powers of two."""
        anchors = [0, 2**16, -(2**40), 2**40, 2**62]
        pool = [
            anchor + offset for anchor in anchors for offset in range(-count, count)
        ]
        return self.sample(pool, count)

    def _key_of(self, table: str, hot_key_count: int | None = None) -> int | None:
        """Return a foreign key from a skewed distribution that includes null and orphan keys."""
        keys = self.keys[table]
        valid_keys = [keys[0], self.choice(keys[:hot_key_count]), self.choice(keys)]
        options = [*valid_keys, None, self._new_key()]
        return self.choices(options, [25, 57, 8, 5, 5])[0]

    def _new_key(self) -> int:
        return 1_000_000 + self.randrange(6)

    def _text(self, options: list[str], max_length: int = 255) -> str:
        text = self.choice(options)
        padded = text.ljust(max_length + 5)
        too_long = text.ljust(max_length + 1, "ž")
        return self.choices([text, padded, too_long], [92, 4, 4])[0]

    def _title(self) -> str:
        return unicodedata.normalize(self.choice(["NFC", "NFD"]), self._text(_TITLES))

    def _hours(self) -> tuple[int, int]:
        return self.choice([(28800, 72000), (85800, 7200), (7200, 7200), (0, 86399)])

    def _published(self) -> date:
        boundaries = [
            date(2018, 12, 31),
            date(2019, 1, 1),
            date(2022, 12, 31),
            date(2023, 1, 1),
        ]
        return self.choice([*boundaries, REPORT_DATE, date(1500, 3, 1)])

    def _author(self) -> tuple:
        dob = self.choices(
            [date(1970, 1, 1), date(1979, 12, 31), date(2019, 1, 1)], [6, 3, 1]
        )[0]
        gender_id = self.choice([None, 0, 0, self._key_of("genders")])
        name_parts = self.choice(_FIRST_NAMES), self._text(_SURNAMES)
        return *name_parts, dob, self._key_of("countries"), gender_id

    def _credit(self) -> tuple:
        if self.random() < 0.15:
            offset = self.randrange(12)
            author_id = self.keys["authors"][-1 - offset - self.randrange(2)]
            return author_id, self.keys["books"][-1 - offset], "Main author"
        return (
            self._key_of("authors", 16),
            self._key_of("books", 24),
            self.choice(_ROLES),
        )

    def _period(self) -> tuple[date, date]:
        boundaries = [
            date(2023, 1, 1),
            date(2023, 6, 1),
            date(2021, 10, 1),
            date(1582, 10, 9),
        ]
        anchor = self.choices([REPORT_DATE, *boundaries], [60, 15, 15, 9, 1])[0]
        loan_date = anchor + timedelta(days=self.randint(-25, 25))
        duration_days = self.choices(
            [-3, -1, 0, 1, 4, 20, 400], [2, 4, 25, 25, 25, 17, 2]
        )[0]
        due_date = loan_date + timedelta(days=duration_days)
        return loan_date, self.choices([due_date, date.max], [99, 1])[0]

    def _moment(self) -> datetime:
        jitter = timedelta(
            minutes=10 * self.randrange(9), microseconds=self.choice([0, 0, 1, -1])
        )
        return self.choice(_TIMESTAMPS) + jitter

    def _request(self, key: int) -> tuple:
        period = [self._sometimes_null(day) for day in self._period()]
        return (
            key,
            self._moment(),
            self._key_of("book_instances"),
            self._key_of("users"),
            *period,
        )

    def _staged_row(self, key: int) -> dict:
        def random_literal(valid: list[str], invalid: list[str]) -> str:
            return self.choice(invalid if self.random() < 0.2 else valid)

        values = {
            "gender_name": self._text(["Male", "not known", "Male ", "x"], 30),
            "type_name": self._text(["BIOGRAPHY", "Art Book", ""], 50),
            "authorship_type": self.choice(_ROLES),
            "instance_code": self._text(["𝔄" * 20, "C2"], 20),
            "title": self._title(),
            "population": 1,
            "average_salary": Decimal("0.10"),
        }
        for name in (
            "country_name",
            "library_name",
            "user_name",
            "author_name",
            "surname",
        ):
            values[name] = self._text(_SURNAMES)
        for name in ("date_of_birth", "publication_date"):
            values[name] = random_literal(_GOOD_DATES, _BAD_DATES)
        for name in ("start_time", "end_time"):
            values[name] = random_literal(_GOOD_TIMES, _BAD_TIMES)
        for table in STAGING_TARGETS:
            keys = [None, self._key_of(table), self._new_key(), 2**62 + 5000]
            values[TABLES[table].key] = self.choices(keys, [35, 30, 32, 3])[0]
        target = self.choice(
            [*STAGING_TARGETS, "books", "book_instances", "book_loans", "Books"]
        )
        metadata = {"row_id": key, "entered_at": self._moment(), "table_name": target}
        return metadata | {
            name: self._sometimes_null(value) for name, value in values.items()
        }

    def _sometimes_null(self, value):
        return None if self.random() < 0.05 else value

    def _delivered(self, rows: list) -> list:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates
