"""Extract fixed-position fields from MARCXML records.

Uses regular expressions rather than an XML parser, so fields can still be extracted from
truncated or malformed records. A dot also matches newlines (DOTALL).
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# MARC 21 positions: leader/07 is the bibliographic level, 008/07-10 the publication year and
# 008/22 the audience. The dots around 008 match either single or double quotes.
_LEVEL_PREFIX_PATTERN = "(?s)<leader>.{7}"
_YEAR_PREFIX_PATTERN = "(?s)<controlfield tag=.008.>.{7}"
_AUDIENCE_PREFIX_PATTERN = "(?s)controlfield tag=.008.>[^<]{22}"

# Matches a sequence of word characters, excluding XML entity names such as &amp;.
_WORD_PATTERN = r"(?U)(?<![&#\w])\w+"


def bibliographic_level(marc_col: str = "marc") -> Column:
    """Extract the bibliographic level code from the first leader, or null if missing."""
    return F.nullif(
        F.regexp_extract(marc_col, _LEVEL_PREFIX_PATTERN + "(.)", 1), F.lit("")
    )


def is_serial(marc_col: str = "marc") -> Column:
    """Match records where any leader indicates a serial or serial component part."""
    return F.col(marc_col).rlike(_LEVEL_PREFIX_PATTERN + "[bs]")


def publication_year(marc_col: str = "marc") -> Column:
    """Extract the year from the first 008 field, or null if it is not four digits."""
    year = F.regexp_extract(marc_col, _YEAR_PREFIX_PATTERN + "(?:([0-9]{4})|.{4})", 1)
    return year.try_cast("int")


def publication_years(marc_col: str = "marc") -> Column:
    """Extract the four-digit years from all 008 fields as an array."""
    years = F.regexp_extract_all(
        marc_col, F.lit(_YEAR_PREFIX_PATTERN + "([0-9]{4})"), 1
    )
    return years.cast("array<int>")


def published_in(years: Iterable[int], marc_col: str = "marc") -> Column:
    """Match records where any 008 field has a publication year in ``years``."""
    years_pattern = "|".join(f"{year:04d}" for year in years)
    return F.col(marc_col).rlike(f"{_YEAR_PREFIX_PATTERN}(?:{years_pattern})")


def audience_code(marc_col: str = "marc") -> Column:
    """Extract the target audience code, or an empty string if missing."""
    return F.regexp_extract(marc_col, _AUDIENCE_PREFIX_PATTERN + "([a-z])", 1)


def subfield_words(marc_col: str = "marc") -> Column:
    """Tokenize all subfields into an array of distinct lowercase words."""
    subfields = F.regexp_extract_all(marc_col, F.lit("subfield code=[^>]*>([^<]*)"), 1)
    text = F.lower(F.array_join(subfields, " "))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
