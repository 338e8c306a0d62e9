"""Extract a page's main text using the wrapper induced for its host.

The wrapper identifies template text, slots that contain links or repeated records, and the slots
with the most prose across the host. Using host-level statistics lets a short article outrank a
long advert on the same page.
"""

from dataclasses import dataclass
from itertools import pairwise

from shelflists.llm.markup import TEXT, Element, extract_tag
from shelflists.llm.wrappers import Term, build_wrapper

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer"
    " header hidden legal login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo recommended related replies reply responses share sharing side sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_HEADER_WORDS = frozenset(["banner", "header", "masthead"])

# A boilerplate keyword after one of these (e.g. ``has-sidebar``) describes layout and is ignored.
_LAYOUT_WORDS = frozenset(["has", "no", "with", "without"])

# Elements that can contain an article, as opposed to content elements such as paragraphs.
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Minimum number of identical occurrences for text to be treated as part of the template.
_MIN_TEMPLATE_MATCHES = 3

# A part is dropped only if another outscores it by more than this factor.
_DOMINANCE_RATIO = 3.0

# Slots averaging fewer characters than this hold a label (e.g. a name or date) rather than prose.
_LABEL_CHARS = 40


@dataclass(slots=True, eq=False)
class _Part:
    """A page element, its matching wrapper term, and the tags in its subtree (``holds``).

    ``weight`` is the expected prose length: the term's mean across the host, distributed among
    sibling matches in proportion to their ``prose``.
    """

    element: Element
    term: Term
    parts: list["_Part"]
    prose: int
    links: int
    holds: set[str]
    weight: float = 0.0

    @property
    def tag(self) -> str:
        return self.element.tag

    @property
    def is_box(self) -> bool:
        """Whether this is a container, excluding anonymous divs used as paragraphs."""
        return self.tag in _CONTAINER_TAGS and not self.element.label.startswith(
            f"div:{TEXT}"
        )


def _mean_prose_chars(term: Term) -> float:
    return term.prose_chars / term.matches


def _is_template(term: Term, parent: Term) -> bool:
    """Return whether a term stays constant while its parent varies."""
    return (
        term.is_constant
        and not parent.is_constant
        and term.matches >= _MIN_TEMPLATE_MATCHES
    )


def _is_record(term: Term) -> bool:
    """Return whether a term is a repeated record with a label and text, such as a user comment."""
    if (
        term.loop != 1
        or len(term.terms) < 2
        or extract_tag(term.label) not in ("article", "div")
    ):
        return False
    fields = [
        field for field in term.terms if extract_tag(field.label) not in _HEADING_TAGS
    ]
    return any(0 < field.chars < _LABEL_CHARS * field.matches for field in fields)


def _find_boilerplate_markers(label: str) -> frozenset[str]:
    tag, *words = label.split(".")
    keywords = (
        word
        for previous, word in pairwise([tag, *words])
        if previous not in _LAYOUT_WORDS
    )
    return _BOILERPLATE_TAGS.intersection([tag]) | _BOILERPLATE_WORDS.intersection(
        keywords
    )


def _is_boilerplate(part: _Part, parent: Term, in_article: bool) -> bool:
    """Check for boilerplate markers, exempting the article's header and enclosing containers."""
    markers = _find_boilerplate_markers(part.element.label)
    has_title = "h1" in part.holds
    if not markers or "hidden" in markers:
        return bool(markers)
    if markers <= _HEADER_WORDS and not part.holds & {"main", "article"}:
        return not (in_article and has_title)
    contains_article = "main" in part.holds or (
        has_title and not _is_template(part.term, parent)
    )
    return not (part.is_box and contains_article)


def _match_wrapper(element: Element, term: Term, in_article: bool) -> _Part:
    """Recursively match an element to the wrapper's terms, dropping marked boilerplate."""
    link_chars = element.link_chars
    root = _Part(
        element, term, [], len(element.text) - link_chars, link_chars, {element.tag}
    )
    terms = {subterm.label: subterm for subterm in term.terms}
    in_article = in_article or element.tag == "article"
    parts_by_label: dict[str, list[_Part]] = {}
    for child in element.children:
        part = _match_wrapper(
            child, terms.get(child.label) or build_wrapper(child), in_article
        )
        if child.tag == TEXT or not _is_boilerplate(part, term, in_article):
            root.parts.append(part)
            root.prose += part.prose
            root.links += part.links
            root.holds |= part.holds
            parts_by_label.setdefault(child.label, []).append(part)
    for matches in parts_by_label.values():
        mean_prose = sum(part.prose for part in matches) / len(matches)
        for part in matches:
            if part.prose and not _is_template(part.term, term):
                part.weight = _mean_prose_chars(part.term) * part.prose / mean_prose
    return root


def _score_content(part: _Part) -> float:
    """Return a part's weight, boosted for article tags and penalized for repeated records."""
    records = (
        [part.term] if _is_record(part.term) else filter(_is_record, part.term.terms)
    )
    record_ratio = sum(term.prose_chars for term in records) / max(
        part.term.prose_chars, 1
    )
    n_tags = len(part.holds & {"main", "article", "h1"})
    return part.weight * _DOMINANCE_RATIO ** (
        n_tags - 2 * record_ratio * ("h1" not in part.holds)
    )


def _lacks_article(page: _Part) -> bool:
    """Return whether a page has only site-wide content and lacks the usual main content slot."""
    labels = {part.element.label for part in page.parts}
    missing_terms = [
        t for t in page.term.terms if t.label not in labels and not t.is_constant
    ]
    common_terms = [
        t for t in missing_terms if 2 * t.matches > page.term.matches and t.optional
    ]
    max_prose = max(
        (
            _mean_prose_chars(t)
            for t in common_terms
            if not _find_boilerplate_markers(t.label)
        ),
        default=0,
    )
    has_own_content = any(part.term.optional and part.weight for part in page.parts)
    if has_own_content or page.holds & {"article", "h1"}:
        return False
    return max_prose > _DOMINANCE_RATIO * sum(part.weight for part in page.parts)


def _select_article_parts(root: _Part) -> list[_Part]:
    """Return the parts of a subtree that make up the article, in document order."""
    containers = [part for part in root.parts if part.is_box]
    if root.tag == "article" or not containers:
        return [root]
    titled_articles = [part for part in containers if {"article", "h1"} <= part.holds]
    if len(titled_articles) == 1:
        return _select_article_parts(titled_articles[0])
    best = max(containers, key=_score_content)
    min_score = _score_content(best) / _DOMINANCE_RATIO
    if sum(part.weight for part in root.parts if not part.is_box) >= min_score:
        return [root]

    def is_content(part: _Part) -> bool:
        is_title = "h1" in part.holds and "h1" not in best.holds and part.weight > 0
        return is_title or part.term is best.term or _score_content(part) >= min_score

    indices = [i for i, part in enumerate(root.parts) if is_content(part)]
    span = root.parts[indices[0] : indices[-1] + 1]
    return (
        _select_article_parts(best)
        if span == [best]
        else [p for p in span if is_content(p) or not p.is_box]
    )


def _is_inline_boilerplate(part: _Part, parent: _Part, after_prose: bool) -> bool:
    """Return whether an article part is template text, a link list or a record following prose."""
    is_group = part.tag in _CONTAINER_TAGS or part.tag in ("ul", "ol")
    is_group_or_named = is_group or part.element.label != part.tag
    return "h1" not in part.holds and (
        (is_group_or_named and _is_template(part.term, parent.term))
        or (is_group and part.links > _DOMINANCE_RATIO * part.prose)
        or (after_prose and _is_record(part.term))
    )


def _extract_text_blocks(root: _Part, after_prose: bool = False) -> list[str]:
    """Return an article's text blocks, skipping inline boilerplate."""
    blocks = [root.element.text] if root.tag == TEXT else []
    for part in root.parts:
        if not _is_inline_boilerplate(part, root, after_prose):
            blocks += _extract_text_blocks(part, after_prose)
        after_prose = after_prose or part.tag == "p"
    return blocks


def extract_article_text(page: Element, wrapper: Term) -> str:
    """Return the article's text blocks joined by newlines, or an empty string if there is none."""
    root = _match_wrapper(page, wrapper, in_article=False)
    parts = [] if _lacks_article(root) else _select_article_parts(root)
    return "\n".join(block for part in parts for block in _extract_text_blocks(part))
