"""Wrapper induction: infer a union-free regular expression that describes all pages of a host.

Each token stream is aligned in turn with the current wrapper (Crescenzi, Mecca and Merialdo,
2001). Text mismatches become variable slots. On a tag mismatch, terms present on only one side
become optional, and tags that then recur become a repeated group. Wrappers align with each other
in the same way, so they can be inferred independently on subsets of a host's pages and merged.
"""

import json
import re
import zlib
from collections.abc import Collection
from dataclasses import astuple, dataclass
from difflib import SequenceMatcher

from shelflists.llm.markup import TEXT, Element

# Maximum number of terms per wrapper and per element. Content pruned from the wrapper is not
# lost: extraction falls back to classifying it from its own page alone.
MAX_TERMS = 2000
_MAX_SIBLINGS = 100

_SLOT = -1


@dataclass(slots=True)
class Term:
    """An element or text node of a wrapper, with match statistics aggregated over all pages.

    A nonzero ``loop`` starts a repeated group of that many siblings. ``content`` is the checksum
    of all text in the term, as long as all matches agree; a text term without one is a slot.
    """

    label: str
    terms: list["Term"]
    content: int
    chars: int
    link_chars: int
    matches: int = 1
    optional: bool = False
    loop: int = 0

    @property
    def is_constant(self) -> bool:
        return self.content != _SLOT

    @property
    def prose_chars(self) -> int:
        return self.chars - self.link_chars

    def size(self) -> int:
        return 1 + sum(term.size() for term in self.terms)

    def dumps(self) -> bytes:
        return zlib.compress(json.dumps(astuple(self), separators=(",", ":")).encode())

    @classmethod
    def loads(cls, serialized: bytes) -> "Term":
        def deserialize(fields: list) -> "Term":
            return cls(fields[0], list(map(deserialize, fields[1])), *fields[2:])

        return deserialize(json.loads(zlib.decompress(serialized)))

    def pattern(self) -> str:
        """Render the wrapper as a regex over ``<label>``, ``</>`` and ``#`` (a text node)."""
        if self.label == TEXT:
            return "#"
        parts = [
            f"(?:{t.pattern()})?" if t.optional else t.pattern() for t in self.terms
        ]
        for start, term in enumerate(self.terms):
            if term.loop:
                parts[start] = f"(?:{parts[start]}"
                parts[start + term.loop - 1] += ")+"
        return f"<{re.escape(self.label)}>{''.join(parts)}</>"


def build_wrapper(element: Element) -> Term:
    """Build the wrapper for a single page or element."""
    if element.tag == TEXT:
        checksum = zlib.crc32(element.text.encode())
        return Term(TEXT, [], checksum, len(element.text), element.link_chars)
    term = Term(
        element.label, [build_wrapper(child) for child in element.children], 0, 0, 0
    )
    for child in term.terms:
        term.content = zlib.crc32(child.content.to_bytes(4), term.content)
        term.chars += child.chars
        term.link_chars += child.link_chars
    if len(term.terms) > 1:
        term.terms = _collapse_repeats(term.terms)
    return term


def generalise(wrapper: Term, sample: Term) -> Term:
    """Extend ``wrapper`` in place to also match ``sample``, which must not be reused afterwards."""
    wrapper.matches += sample.matches
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.optional |= sample.optional
    if wrapper.content != sample.content:
        wrapper.content = _SLOT
    if [(t.label, t.loop) for t in wrapper.terms] == [
        (t.label, t.loop) for t in sample.terms
    ]:
        wrapper.terms = list(map(generalise, wrapper.terms, sample.terms))
    else:
        wrapper.terms = _align(wrapper.terms, sample.terms)
        _prune_to_top_terms([wrapper], wrapper.terms, _MAX_SIBLINGS)
    return wrapper


def trim_wrapper(wrapper: Term) -> Term:
    """Prune a wrapper in place to at most ``MAX_TERMS`` terms."""
    terms = [wrapper]
    for term in terms:
        terms += term.terms
    _prune_to_top_terms(terms, terms, MAX_TERMS)
    return wrapper


def _prune_to_top_terms(
    parents: list[Term], candidates: list[Term], limit: int
) -> None:
    """Keep at most the top ``limit`` candidates by ``chars``, removing the rest from ``parents``."""
    if len(candidates) <= limit:
        return
    threshold = sorted(term.chars for term in candidates)[-limit - 1]
    for parent in parents:
        loop_bodies = [
            parent.terms[start : start + t.loop] for start, t in enumerate(parent.terms)
        ]
        parent.terms = [term for term in parent.terms if term.chars > threshold]
        for body in loop_bodies:
            if remaining := [term for term in body if term.chars > threshold]:
                remaining[0].loop = len(remaining)


def _align(left: list[Term], right: list[Term]) -> list[Term]:
    """Align two term sequences, merging matched terms and marking the rest optional."""
    loops = [
        (term.label, side[start + term.loop - 1].label)
        for side in (left, right)
        for start, term in enumerate(side)
        if term.loop
    ]
    labels = ([term.label for term in side] for side in (left, right))
    aligned = []
    for opcode, *bounds in SequenceMatcher(None, *labels, autojunk=False).get_opcodes():
        left_span = left[bounds[0] : bounds[1]]
        right_span = right[bounds[2] : bounds[3]]
        if opcode == "equal":
            aligned += map(generalise, left_span, right_span)
        else:
            for term in left_span + right_span:
                term.optional = True
            aligned += left_span + right_span
    return _collapse_repeats(aligned, loops)


def _collapse_repeats(
    terms: list[Term], loops: Collection[tuple[str, str]] = ()
) -> list[Term]:
    """Collapse each span with recurring labels, or covered by a loop, into a repeated group."""
    last_index = {term.label: position for position, term in enumerate(terms)}
    collapsed, span_loops, start, end = [], set(), 0, 0
    for position, term in enumerate(terms):
        span_loops.update(loop for loop in loops if loop[0] == term.label)
        end = max(
            end,
            last_index[term.label],
            *(last_index[end_label] for _, end_label in span_loops),
        )
        if position == end:
            collapsed += (
                _build_repeat_body(terms[start : end + 1], span_loops)
                if start < end or span_loops
                else [term]
            )
            start, span_loops = end + 1, set()
    return collapsed


def _build_repeat_body(span: list[Term], loops: set[tuple[str, str]]) -> list[Term]:
    """Build a repeated group's body, marking its terms optional unless all repetitions match."""
    body: dict[str, Term] = {}
    for term in span:
        if body.setdefault(term.label, term) is not term:
            generalise(body[term.label], term)
    labels = list(body)
    is_exact_repeat = [term.label for term in span] == labels * (len(span) // len(body))
    is_regular = is_exact_repeat and loops <= {(labels[0], labels[-1])}
    for term in body.values():
        term.optional |= not is_regular
        term.loop = 0
    span[0].loop = len(body)
    return list(body.values())
