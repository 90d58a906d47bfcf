"""Rule-based PII detection using regex patterns and checksums."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# If an address does not match at the start of a character run, it cannot match later in that run.
# The first two patterns consume the run anyway and leave `rest` unset, keeping the search linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(?P<rest>(?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A half-open code point range [`start`, `end`). `kind` is an index into `KINDS`."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: str, check_luhn: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind that pass its validation."""
    spans = []
    if "@" in text:
        spans += [
            _match_to_span("email", match)
            for match in _EMAIL.finditer(text)
            if match["rest"]
        ]
    if not _DIGIT.search(text):
        return spans
    for match in _IP.finditer(text):
        if match["rest"] and all(map(_is_octet, match[0].split("."))):
            spans.append(_match_to_span("ip", match))
    for match in _CARD.finditer(text):
        digits = _DIGIT.findall(match[0])
        if 14 <= len(digits) <= 19 and (not check_luhn or _passes_luhn(digits)):
            spans.append(_match_to_span("card", match))
    for match in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(match[0])) <= 15:
            spans.append(_match_to_span("phone", match))
    return spans


def _match_to_span(kind: str, match: re.Match) -> Span:
    return Span(match.start(), KINDS.index(kind), match.end())


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or "0") <= 255


def _passes_luhn(digits: list[str]) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
