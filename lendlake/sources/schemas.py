"""Schema and constraint definitions for the ten stored tables and the two feeds."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed values for enumerated columns. Values are upper-cased before comparison.
GENDER_NAMES = ("MALE", "FEMALE", "NOT APPLICABLE", "NOT KNOWN")
GENRE_NAMES = (
    "READING MATERIAL",
    "ART BOOK",
    "SCIENCE BOOK",
    "BIOGRAPHY",
    "PROFESSIONAL BOOK",
)
AUTHOR_ROLES = ("MAIN AUTHOR", "CO-AUTHOR")

# Field metadata keys used to persist column constraints with a table.
REQUIRED = "required"
MAX_LENGTH = "max_length"
ALLOWED = "allowed"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints."""

    name: str
    data_type: DataType
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None
    # "date" or "time" for a column that arrives as a string in staged rows.
    literal: str | None = None

    @property
    def field(self) -> StructField:
        metadata = {} if self.max_length is None else {MAX_LENGTH: self.max_length}
        return StructField(self.name, self.data_type, metadata=metadata)

    @property
    def rules(self) -> dict:
        """The column's constraints as field metadata."""
        allowed_metadata = {ALLOWED: list(self.allowed)} if self.allowed else {}
        return {REQUIRED: self.required, **self.field.metadata, **allowed_metadata}

    def as_stored_in(self, stored_field: StructField) -> "ColumnSpec":
        """Return a copy of this spec updated with the stored field's type and any constraints."""
        metadata = stored_field.metadata
        is_string = isinstance(stored_field.dataType, StringType)
        return replace(
            self,
            data_type=stored_field.dataType,
            required=metadata.get(REQUIRED, self.required),
            max_length=metadata.get(MAX_LENGTH, self.max_length) if is_string else None,
            allowed=tuple(metadata.get(ALLOWED, self.allowed)),
        )


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its name, surrogate key name and non-key columns."""

    name: str
    key: str
    values: tuple[ColumnSpec, ...]

    @property
    def columns(self) -> tuple[ColumnSpec, ...]:
        return (ColumnSpec(self.key, LongType()), *self.values)

    @property
    def schema(self) -> StructType:
        return StructType([column.field for column in self.columns])

    @property
    def references(self) -> tuple[ColumnSpec, ...]:
        """The foreign key columns. Each has the same name as its parent table's primary key."""
        return tuple(column for column in self.values if column.parent)


def _text(name: str, max_length: int = 255, **constraints) -> ColumnSpec:
    return ColumnSpec(name, StringType(), max_length=max_length, **constraints)


def _date_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, DateType(), literal="date")


def _time_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, IntegerType(), literal="time")


def _foreign_key(name: str, parent: str) -> ColumnSpec:
    return ColumnSpec(name, LongType(), required=False, parent=parent)


def _table(name: str, key: str, *value_columns: ColumnSpec) -> TableSpec:
    return TableSpec(name, key, value_columns)


TABLES: dict[str, TableSpec] = {
    table.name: table
    for table in (
        _table("genders", "gender_id", _text("gender_name", 30, allowed=GENDER_NAMES)),
        _table(
            "book_types", "book_type_id", _text("type_name", 50, allowed=GENRE_NAMES)
        ),
        _table(
            "countries",
            "country_id",
            _text("country_name"),
            ColumnSpec("population", IntegerType()),
            ColumnSpec("average_salary", DecimalType(10, 2)),
        ),
        _table(
            "libraries",
            "library_id",
            _text("library_name"),
            _time_column("start_time"),
            _time_column("end_time"),
        ),
        _table("users", "user_id", _text("user_name")),
        _table(
            "authors",
            "author_id",
            _text("author_name"),
            _text("surname"),
            _date_column("date_of_birth"),
            _foreign_key("country_id", "countries"),
            _foreign_key("gender_id", "genders"),
        ),
        _table(
            "books",
            "book_id",
            _text("title"),
            _date_column("publication_date"),
            _foreign_key("book_type_id", "book_types"),
        ),
        _table(
            "authorship",
            "authorship_id",
            _foreign_key("author_id", "authors"),
            _foreign_key("book_id", "books"),
            _text("authorship_type", 20, required=False, allowed=AUTHOR_ROLES),
        ),
        _table(
            "book_instances",
            "instance_id",
            _foreign_key("book_id", "books"),
            _foreign_key("library_id", "libraries"),
            _text("instance_code", 20),
        ),
        _table(
            "book_loans",
            "loan_id",
            _foreign_key("instance_id", "book_instances"),
            _foreign_key("user_id", "users"),
            _date_column("loan_date"),
            _date_column("due_date"),
        ),
    )
}

# Staged rows can target any table except book_loans, which is loaded from loan requests.
STAGING_TARGETS = tuple(name for name in TABLES if name != "book_loans")


def _staged_rows_schema() -> StructType:
    """Build a wide schema covering every staging target, with dates and times as raw strings."""
    payload = {
        column.name: StructField(
            column.name, StringType() if column.literal else column.data_type
        )
        for name in STAGING_TARGETS
        for column in TABLES[name].columns
    }
    envelope = [
        StructField("row_id", LongType()),
        StructField("entered_at", TimestampNTZType()),
        StructField("table_name", StringType()),
    ]
    return StructType([*envelope, *payload.values()])


FEEDS: dict[str, StructType] = {
    "loan_requests": StructType(
        [
            StructField("request_id", LongType()),
            StructField("requested_at", TimestampNTZType()),
            *(column.field for column in TABLES["book_loans"].values),
        ]
    ),
    "staged_rows": _staged_rows_schema(),
}


def get_declared_schema(name: str) -> StructType:
    """Return the declared schema of a stored table or feed."""
    return FEEDS[name] if name in FEEDS else TABLES[name].schema


def group_by_dependency_level(
    names: tuple[str, ...] = tuple(TABLES),
) -> list[list[str]]:
    """Group tables by foreign key depth, parents first. Tables in a group can load in parallel."""

    def get_depth(name: str) -> int:
        return max(
            (get_depth(column.parent) + 1 for column in TABLES[name].references),
            default=0,
        )

    depths = {name: get_depth(name) for name in names}
    return [
        [name for name in names if depths[name] == level]
        for level in sorted(set(depths.values()))
    ]
