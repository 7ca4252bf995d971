"""PII detection in a single text: emails, IP addresses, card and phone numbers, and listed names."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A match at ``text[start:end]``. ``value`` is normalised across all spellings of an entity."""

    kind: str
    start: int
    end: int
    value: str


class _IdentifierType(NamedTuple):
    """A regex and a parser that returns a match's normalised value, or None if it is invalid.

    ``search`` skips start positions that cannot match once the previous position has failed, which
    keeps the search linear on long runs of letters or digits.
    """

    name: str
    pattern: re.Pattern
    search: re.Pattern
    value: Callable[[str], str | None]


def _make_identifier_type(
    name: str, pattern: str, parser: Callable[[str], str | None], run: str = ""
) -> _IdentifierType:
    lookbehind = f"(?<!{run})" if run else ""
    return _IdentifierType(
        name, re.compile(pattern), re.compile(lookbehind + pattern), parser
    )


def _parse_ip_address(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(found: str) -> str | None:
    digits = _NON_DIGIT_PATTERN.sub("", found)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        digits if (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0 else None
    )


def _parse_phone_number(found: str) -> str | None:
    digits = _NON_DIGIT_PATTERN.sub("", found)
    return digits if 9 <= len(digits) <= 15 else None


_IDENTIFIER_TYPES = (
    _make_identifier_type(
        "email",
        rf"{_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        str.lower,
        run=_EMAIL_LOCAL_CHARS,
    ),
    _make_identifier_type(
        "ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _parse_ip_address, run="[0-9]"
    ),
    _make_identifier_type("card", r"[0-9](?:[ -]?[0-9])+", _parse_card_number),
    _make_identifier_type("phone", r"\+[0-9][ ().0-9-]+[0-9]", _parse_phone_number),
)

IDENTIFIER_TYPE_NAMES = tuple(
    identifier_type.name for identifier_type in _IDENTIFIER_TYPES
)

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


class IdentifierDetector:
    """Detects identifiers, plus case-insensitive whole-word matches of ``names`` as kind ``name``."""

    def __init__(self, names: Sequence[str] = ()):
        self._kinds = list(_IDENTIFIER_TYPES)
        self.telltale = PREFILTER_PATTERN
        if names_longest_first := sorted(filter(None, names), key=len, reverse=True):
            names_pattern = "|".join(map(re.escape, names_longest_first))
            self._kinds.append(
                _make_identifier_type(
                    "name", rf"(?<!\w)(?i:{names_pattern})(?!\w)", str.lower
                )
            )
            self.telltale = "(?s)."

    def mentions(self, text: str) -> list[Span]:
        """Return the leftmost non-overlapping matches of each type, ordered by start, then type.

        A match that fails validation is dropped, and its characters are not rescanned for that type.
        """
        spans = (
            span
            for identifier_type in self._kinds
            for span in _iter_matches(identifier_type, text)
        )
        return sorted(spans, key=lambda span: span.start)


def _iter_matches(identifier_type: _IdentifierType, text: str) -> Iterator[Span]:
    pos = 0
    while match := identifier_type.pattern.match(
        text, pos
    ) or identifier_type.search.search(text, pos):
        pos = match.end()
        if value := identifier_type.value(match[0]):
            yield Span(identifier_type.name, match.start(), pos, value)
