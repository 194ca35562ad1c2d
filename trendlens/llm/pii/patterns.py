"""Regex detection of PII in standard formats, and validation of model-predicted values."""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Standard formats. Email matching starts at the @ to keep the run time linear on long words.
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every IP address and card number lies within a match of this pattern.
_NUMERIC = re.compile(r"[0-9][0-9 .-]{6,}")
_NON_DIGITS = re.compile(r"[^0-9]")
_AT = r" ?(?:@|[(\[{]at[)\]}]) ?"
_DOT = r"(?:\.| ?[(\[{](?:dot|\.)[)\]}] ?)"
_ANY_EMAIL = re.compile(rf"[\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+", re.IGNORECASE)


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def find_standard_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    matches = (
        [("phone", match) for match in _PHONE.finditer(text)] if "+" in text else []
    )
    for candidate in _NUMERIC.finditer(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD)):
            matches += [
                (kind, match) for match in pattern.finditer(text, *candidate.span())
            ]
    numbers = [
        Span(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sort_spans([*_find_email_spans(text), *numbers])


def is_valid(kind: str, value: str) -> bool:
    """Return whether a value, in standard or obfuscated form, is valid for the given PII kind."""
    if kind == "email":
        return _ANY_EMAIL.fullmatch(value) is not None
    if kind == "ip":
        return _is_ipv6(value) if ":" in value else _is_ipv4(value)
    digits = _NON_DIGITS.sub("", value)
    if any(character.isalpha() for character in value):
        return False
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 9 <= len(digits) <= 15 and digits != value


def luhn_remainder(digits: str) -> int:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _find_email_spans(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _is_ipv4(value: str) -> bool:
    octets = re.split(_DOT, value)
    return len(octets) == 4 and all(
        re.fullmatch("0*[0-9]{1,3}", octet) and int(octet[-3:]) <= 255
        for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False
