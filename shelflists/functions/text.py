"""Literal text matching for shelf names and copy formats."""

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps SQL SIMILAR TO metacharacters to their regex equivalents.
_SIMILAR_TO_REGEX_MAP = {"%": ".*", "_": ".", "(": "(?:", ")": ")", "|": "|"}


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Match text that contains any of the terms as a case-sensitive substring."""
    return reduce(operator.or_, (text.contains(term) for term in terms))


def contains_any_case(text: Column, terms: Iterable[str]) -> Column:
    """Match text that contains any of the terms as a case-insensitive substring."""
    return text.rlike("(?iu)" + "|".join(map(re.escape, terms)))


def similar_to(text: Column, pattern: str) -> Column:
    """Match the full text against a SIMILAR TO pattern of ``%``, ``_``, groups and ``|``."""
    regex = "".join(
        _SIMILAR_TO_REGEX_MAP.get(char) or re.escape(char) for char in pattern
    )
    return text.rlike(rf"(?s)\A(?:{regex})\z")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


@dataclass(frozen=True)
class TextRule:
    """String-matching conditions combined with AND.

    Values are not trimmed or normalised. Null fails every condition, so it matches only a
    rule with no conditions.
    """

    one_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()
    contains_any_case: tuple[str, ...] = ()
    lacks: tuple[str, ...] = ()
    pattern: str | None = None

    def __post_init__(self) -> None:
        for terms in (
            self.one_of,
            self.none_of,
            self.contains,
            self.contains_any_case,
            self.lacks,
        ):
            if isinstance(terms, str):
                raise ValueError(f"expected a list of terms, not the text {terms!r}")

    def test(self, column: str) -> Column:
        """Build a predicate that applies this rule to the named column."""
        text = F.col(column)
        conditions = [F.lit(True)]
        if self.one_of:
            conditions.append(text.isin(*self.one_of))
        if self.none_of:
            conditions.append(~text.isin(*self.none_of))
        if self.contains:
            conditions.append(contains_any(text, self.contains))
        if self.contains_any_case:
            conditions.append(contains_any_case(text, self.contains_any_case))
        if self.lacks:
            conditions.append(~contains_any(text, self.lacks))
        if self.pattern is not None:
            conditions.append(similar_to(text, self.pattern))
        return reduce(operator.and_, conditions)
