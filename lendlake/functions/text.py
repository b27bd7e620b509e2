"""Text length and normalization helpers. "Space" means U+0020, and lengths are in code points."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text containing only code points below the combining marks (U+0300) is already in NFC.
_NFC_CANDIDATE_PATTERN = r"[^\x{0000}-\x{02FF}]"


def text_length(text: Column) -> Column:
    """Return the length checked against a column's limit, which excludes trailing spaces."""
    return F.length(F.rtrim(text))


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in, so text that may change uses a pandas UDF."""

    @F.pandas_udf("string")
    def to_nfc(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    return F.coalesce(to_nfc(F.when(text.rlike(_NFC_CANDIDATE_PATTERN), text)), text)


def fold_case(text: Column) -> Column:
    """Normalize text to NFC and lowercase it, preserving accents."""
    return F.lower(normalize_nfc(text))


def fold_title(title: Column) -> Column:
    """Normalize a title for deduplication: fold case, then collapse and trim whitespace."""
    return F.trim(F.regexp_replace(fold_case(title), r"[ \t\r\n]+", " "))


def normalize_name(name: Column) -> Column:
    """Normalize a personal name for deduplication: fold case and remove all spaces."""
    return F.replace(fold_case(name), F.lit(" "))


def words(text: Column) -> Column:
    """Tokenize text into case-folded alphanumeric words."""
    return F.regexp_extract_all(fold_case(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
