"""Parse possibly malformed HTML into a well-nested tree of block elements and text nodes."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

TEXT = "#text"

# Block-level elements. Other elements are inline, and their text merges into the enclosing block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(["body", "br", "head", "hr", "html"])
_LAYOUT_TAGS = frozenset(["div", "td"])

# Elements whose content is excluded from the page text.
_SKIPPED_TAGS = (
    "button iframe noscript script select style svg template textarea title".split()
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE) for name in _SKIPPED_TAGS
}

# Open elements that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Elements nested deeper than this only split the text, which bounds tree traversal depth.
_MAX_DEPTH = 60

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?: "[^"]*+" | '[^']*+' )? )*+) >?
           | !--.*?(?: --> | \Z )
           | [!?][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block element or text node. ``link_chars`` counts the characters of ``text`` in links.

    ``label`` joins the tag with the words in its class, id and role, e.g. ``div.main.column``.
    """

    tag: str
    label: str
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def extract_tag(label: str) -> str:
    """Return the tag name at the start of a label."""
    return label.partition(".")[0].partition(":")[0]


def _build_label(tag: str, attributes: str) -> str:
    words = [tag]
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words += _NAME_WORD_PATTERN.findall(value)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            words.append("hidden")
    return ".".join(words).lower()


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating overlong numeric ones that Python would reject."""
    return html.unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _tokenize_html(page: str):
    """Yield (preceding text, tag name, end tag marker, attributes) for each tag."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(page, position):
        is_end, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page[position : match.start()], tag, is_end, attributes
        position = match.end()
        if tag in _END_TAG_PATTERNS and not (
            is_end or tag in unclosed_tags or attributes.endswith("/")
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(page, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(tag)
    yield page[position:], "html", "/", ""


def _label_anonymous_containers(parent: Element) -> None:
    """Label anonymous containers by first child tag and by run of consecutive similar siblings."""
    run_counts: dict[str, int] = defaultdict(int)
    previous_prefix = None
    for child in parent.children:
        prefix = None
        if child.children and child.label in _LAYOUT_TAGS:
            prefix = f"{child.tag}:{child.children[0].tag}"
            run_counts[prefix] += prefix != previous_prefix
            child.label = f"{prefix}:{run_counts[prefix]}"
        if child.children and child.tag != "p":
            _label_anonymous_containers(child)
        previous_prefix = prefix


def parse(page: str) -> Element:
    """Parse a page into a tree of blocks, decoding entities and collapsing whitespace."""
    stack = [Element("html", "html")]
    fragments, link_chars, in_link = [], 0, False
    for text, tag, is_end, attributes in _tokenize_html(page):
        if text:
            fragments.append(_decode_entities(text))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        if tag == "a":
            in_link = not is_end and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            continue
        if block := " ".join("".join(fragments).split()):
            stack[-1].children.append(
                Element(TEXT, TEXT, [], block, min(link_chars, len(block)))
            )
        fragments, link_chars = [], 0
        if tag in _BREAK_TAGS:
            continue
        if is_end:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            in_link = False
        else:
            while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                stack.pop()
            if len(stack) < _MAX_DEPTH:
                stack.append(
                    Element(tag, _build_label(tag, attributes) if attributes else tag)
                )
                stack[-2].children.append(stack[-1])
    _label_anonymous_containers(stack[0])
    return stack[0]
