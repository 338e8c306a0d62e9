"""The seventeen built-in list types."""

from shelflists.defaults import LONG_WINDOW_DAYS
from shelflists.functions import shelf_names
from shelflists.functions.text import TextRule
from shelflists.plans.list_types import (
    Level,
    NewTitles,
    RecentReturns,
    ShelfFilter,
    TopLoans,
)

NEW_IN_CONSORTIUM = NewTitles(
    name="allnewitems",
    level=Level.CONSORTIUM,
    shelf_name=shelf_names.GENERAL_IN_CONSORTIUM,
)
NEW_IN_SYSTEM = NewTitles(
    name="newitems", level=Level.SYSTEM, shelf_name=shelf_names.GENERAL_IN_SYSTEM
)
NEW_AT_BRANCH = NewTitles(name="newitemsbranch", level=Level.BRANCH, dated_by_pool=True)

NEW_YOUNG_ADULT_IN_CONSORTIUM = NewTitles(
    name="allnewyoungadult", level=Level.CONSORTIUM, shelf_name=shelf_names.YOUNG_ADULT
)
NEW_YOUNG_ADULT_IN_SYSTEM = NewTitles(
    name="newyoungadult", level=Level.SYSTEM, shelf_name=shelf_names.YOUNG_ADULT
)
NEW_KIDS_IN_CONSORTIUM = NewTitles(
    name="allnewkids",
    level=Level.CONSORTIUM,
    shelves=ShelfFilter.VISIBLE,
    shelf_name=shelf_names.KIDS,
    years=(),
    serials=True,
)
NEW_KIDS_IN_SYSTEM = NewTitles(
    name="newkids",
    level=Level.SYSTEM,
    shelves=ShelfFilter.VISIBLE,
    own_shelves=False,
    shelf_name=shelf_names.KIDS,
)

NEW_LARGE_PRINT = NewTitles(
    name="allnewlp",
    level=Level.CONSORTIUM,
    shelf_name=shelf_names.LARGE_PRINT,
    serials=True,
)
NEW_VIDEO = NewTitles(
    name="allnewdvds",
    level=Level.CONSORTIUM,
    shelves=ShelfFilter.ANY,
    modifier=TextRule(one_of=("DVD", "Bluray", "DVD Box Set")),
    serials=True,
)
NEW_AUDIOBOOKS = NewTitles(
    name="allnewaudiobooks",
    level=Level.CONSORTIUM,
    shelves=ShelfFilter.ANY,
    modifier=TextRule(one_of=("Audiobook CD",)),
    serials=True,
)

RETURNS_IN_CONSORTIUM = RecentReturns(name="allrecentreturned", level=Level.CONSORTIUM)
RETURNS_IN_SYSTEM = RecentReturns(name="recentreturned", level=Level.SYSTEM)

TOP_14_DAYS_IN_CONSORTIUM = TopLoans(
    name="alllast14daytopcirc",
    level=Level.CONSORTIUM,
    shelf_name=shelf_names.NO_MAGAZINE,
)
TOP_14_DAYS_IN_SYSTEM = TopLoans(
    name="last14daytopcirc", level=Level.SYSTEM, shelf_name=shelf_names.NO_MAGAZINE
)
TOP_90_DAYS = TopLoans(
    name="last90daytopcirc",
    level=Level.SYSTEM,
    days=LONG_WINDOW_DAYS,
    shelf_name=shelf_names.NO_MAGAZINE,
)
TOP_90_DAYS_VIDEO = TopLoans(
    name="last90daytopcircdvd",
    level=Level.SYSTEM,
    days=LONG_WINDOW_DAYS,
    shelf_name=shelf_names.VIDEO,
)
TOP_90_DAYS_NO_VIDEO = TopLoans(
    name="last90daytopcircnodvd",
    level=Level.SYSTEM,
    days=LONG_WINDOW_DAYS,
    shelf_name=shelf_names.NO_VIDEO_OR_MAGAZINE,
    modifier=TextRule(lacks=("DVD",)),
)

LOAN_TYPES = (
    RETURNS_IN_CONSORTIUM,
    RETURNS_IN_SYSTEM,
    TOP_14_DAYS_IN_CONSORTIUM,
    TOP_14_DAYS_IN_SYSTEM,
    TOP_90_DAYS,
    TOP_90_DAYS_VIDEO,
    TOP_90_DAYS_NO_VIDEO,
)
MAIN_TYPES = (
    NEW_IN_CONSORTIUM,
    NEW_IN_SYSTEM,
    NEW_YOUNG_ADULT_IN_CONSORTIUM,
    NEW_YOUNG_ADULT_IN_SYSTEM,
    NEW_KIDS_IN_CONSORTIUM,
    NEW_KIDS_IN_SYSTEM,
    NEW_LARGE_PRINT,
    NEW_VIDEO,
    NEW_AUDIOBOOKS,
    *LOAN_TYPES,
)
BRANCH_TYPES = (NEW_AT_BRANCH,)
ALL_TYPES = MAIN_TYPES + BRANCH_TYPES
