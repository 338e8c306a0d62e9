"""List type configuration: ranking family, organisation level and shelf filters."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import Any, ClassVar, TypeVar

from shelflists.defaults import MAX_LIST_SIZE, SHORT_WINDOW_DAYS
from shelflists.functions.text import TextRule


class Level(StrEnum):
    """The part of the organisation that a list covers."""

    CONSORTIUM = "consortium"  # all rows, including those from unknown libraries
    SYSTEM = "system"  # the subtree rooted at the parent of the owner's home unit
    BRANCH = "branch"  # the subtree rooted at the owner's home unit


class ShelfFilter(StrEnum):
    """Filter that selects a list's eligible shelves by their flags."""

    OPEN = "open"  # visible, holdable and circulating
    VISIBLE = "visible"
    ANY = "any"  # includes unknown shelves


@dataclass(frozen=True, kw_only=True)
class ListType:
    """Settings common to all families. Lists match a type when their description equals ``name``.

    ``own_shelves`` restricts a system or branch list to shelves owned within its scope.
    ``modifier`` filters on the copy's format, and ``places`` is the maximum list length.
    """

    family: ClassVar[str]

    name: str
    level: Level
    shelves: ShelfFilter = ShelfFilter.OPEN
    own_shelves: bool = True
    shelf_name: TextRule = TextRule()
    modifier: TextRule = TextRule()
    places: int = MAX_LIST_SIZE

    def __post_init__(self) -> None:
        for field_name in ("places", "pool", "days"):
            value = getattr(self, field_name, 1)
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{field_name} must be a positive whole number, not {value!r}"
                )

    @property
    def scoped(self) -> bool:
        """Whether the list is restricted to a system or branch."""
        return self.level != Level.CONSORTIUM


@dataclass(frozen=True, kw_only=True)
class NewTitles(ListType):
    """List type that ranks the titles of the ``pool`` newest copies.

    A title must be published in one of ``years`` (any year if empty) and held in the list's
    scope. Serials are excluded unless ``serials`` is set. The list date comes from the title's
    latest holding, or from its newest copy in the pool if ``dated_by_pool`` is set.
    """

    family: ClassVar[str] = "new"

    pool: int = 300
    years: tuple[int, ...] = (2015, 2016)
    serials: bool = False
    dated_by_pool: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if not all(isinstance(year, int) and 0 <= year <= 9999 for year in self.years):
            raise ValueError(
                f"years must be numbers of up to four digits, not {self.years!r}"
            )


@dataclass(frozen=True, kw_only=True)
class RecentReturns(ListType):
    """List type that ranks the titles of the ``pool`` latest returns."""

    family: ClassVar[str] = "returned"

    pool: int = 200


@dataclass(frozen=True, kw_only=True)
class TopLoans(ListType):
    """List type that ranks titles by loan count over the last ``days`` days."""

    family: ClassVar[str] = "top"

    days: int = SHORT_WINDOW_DAYS


FAMILIES = {
    family_cls.family: family_cls for family_cls in (NewTitles, RecentReturns, TopLoans)
}

SomeType = TypeVar("SomeType", bound=ListType)


def filter_by_family(
    types: Iterable[ListType], family_cls: type[SomeType]
) -> list[SomeType]:
    """Return the list types that are instances of ``family_cls``."""
    return [list_type for list_type in types if isinstance(list_type, family_cls)]


def _lists_to_tuples(settings: Mapping[str, Any]) -> dict[str, Any]:
    return {key: tuple(v) if isinstance(v, list) else v for key, v in settings.items()}


def _parse_list_type(settings: Mapping[str, Any]) -> ListType:
    kwargs = _lists_to_tuples(settings)
    family = kwargs.pop("family", None)
    if family not in FAMILIES:
        raise ValueError(f"family must be one of {', '.join(FAMILIES)}")
    for key, enum_cls in (("level", Level), ("shelves", ShelfFilter)):
        if key in kwargs:
            kwargs[key] = enum_cls(kwargs[key])
    for key in ("shelf_name", "modifier"):
        kwargs[key] = TextRule(**_lists_to_tuples(dict(kwargs.get(key, {}))))
    return FAMILIES[family](**kwargs)


def from_settings(definitions: Iterable[Mapping[str, Any]]) -> list[ListType]:
    """Parse list types from mappings, such as loaded JSON. Each must specify a ``family``."""
    types_by_name = {}
    for settings in definitions:
        try:
            list_type = _parse_list_type(settings)
        except (TypeError, ValueError) as error:
            raise ValueError(f"list type {settings.get('name')!r}: {error}") from error
        if types_by_name.setdefault(list_type.name, list_type) is not list_type:
            raise ValueError(f"list type {list_type.name!r} is defined twice")
    return list(types_by_name.values())
