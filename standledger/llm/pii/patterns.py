"""Regex detection of PII in standard formats, and plausibility checks for other formats."""

from __future__ import annotations

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

#: Group 1 is set in a real match. To avoid rescanning long runs, the email pattern also consumes
#: words without a domain, and the IP pattern only matches from the start of a run of digits.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"([0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3})"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding invalid ones."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and _is_valid(kind, match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a value detected by the tagger could be PII of the given kind."""
    if kind == "email":
        return bool(
            re.search(r"\w\W*(@|\Wat\W).*\w\W*(\.|\Wdot\W)\W*\w", value, re.IGNORECASE)
        )
    if kind == "ip":
        parts = re.split(r"\[?\.\]?", value)
        return (
            _are_ipv4_octets(parts)
            or ("::" in value or value.count(":") == 7)
            and len(value) > 8
        )
    if kind == "phone":
        return 9 <= len(_extract_digits(value)) <= 15
    return _is_valid(kind, value)


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return _are_ipv4_octets(value.split("."))
    if kind == "card":
        return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(_extract_digits(value)) <= 15


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _are_ipv4_octets(parts: list[str]) -> bool:
    is_octet = (
        re.fullmatch("0*[0-9]{1,3}", part) and int(part[-3:]) <= 255 for part in parts
    )
    return len(parts) == 4 and all(is_octet)
