"""Rules for classifying a copy's audience and format by its shelf name."""

from shelflists.functions.text import TextRule

# Shelf name keywords that indicate an audience or format.
YOUNG_ADULT_WORDS = ("YA", "Young Adult", "YOUNG ADULT")
KIDS_WORDS = ("Children", "CHILDREN", "JUV", "Juvenile", "YOUTH", "Youth")
VIDEO_WORDS = ("DVD", "Video")
MAGAZINE_WORDS = ("Magazines", "MAGAZINES", "PERIODICALS", "ADULTOS ESPANOL REVISTAS")

# Exact names of the magazine and storage shelves excluded from the general new-title lists.
CONSORTIUM_EXCLUDED_SHELVES = (
    "Magazines",
    "MAGAZINES",
    "PERIODICALS",
    "Periodicals",
    "ADULT MAGAZINES",
    "Stacks",
    "Storage",
    "CHILDREN'S MAGAZINES",
    "ADULTOS ESPANOL REVISTAS",
)
SYSTEM_EXCLUDED_SHELVES = (
    "Magazines",
    "MAGAZINES",
    "PERIODICALS",
    "ADULT MAGAZINES",
    "Adult Magazines",
    "Stacks",
    "Storage",
    "CHILDREN'S MAGAZINES",
    "Young Adult Magazines",
    "ADULTOS ESPANOL REVISTAS",
)

# Exact names of the children's magazine shelves.
KIDS_MAGAZINE_SHELVES = ("Juvenile Magazines", "CHILDREN'S MAGAZINES")

YOUNG_ADULT = TextRule(contains=YOUNG_ADULT_WORDS)
KIDS = TextRule(contains=KIDS_WORDS, none_of=KIDS_MAGAZINE_SHELVES)
LARGE_PRINT = TextRule(contains_any_case=("large print",))
VIDEO = TextRule(contains=VIDEO_WORDS)
MAGAZINE = TextRule(contains=MAGAZINE_WORDS)
NO_MAGAZINE = TextRule(lacks=MAGAZINE_WORDS)
NO_VIDEO_OR_MAGAZINE = TextRule(lacks=VIDEO_WORDS + MAGAZINE_WORDS)
GENERAL_IN_CONSORTIUM = TextRule(none_of=CONSORTIUM_EXCLUDED_SHELVES)
GENERAL_IN_SYSTEM = TextRule(none_of=SYSTEM_EXCLUDED_SHELVES)
