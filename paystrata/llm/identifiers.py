"""Detect PII using regexes and validity checks: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Every identifier contains at least one of these characters.
IDENTIFIER_PREFILTER_PATTERN = "[0-9@]"


class Identifier(NamedTuple):
    """A match with byte offsets. ``value`` is normalised, so different formats of one address or number are equal."""

    kind: str
    start: int
    end: int
    value: bytes


def _extract_digits(match: re.Match) -> bytes:
    return match[0].translate(None, b" ()+.-")


def _parse_email(match: re.Match) -> bytes | None:
    return match[0].lower() if match["rest"] else None


def _parse_ip(match: re.Match) -> bytes | None:
    if not match["rest"]:
        return None
    octets = [octet.lstrip(b"0") or b"0" for octet in match[0].split(b".")]
    return (
        b".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card(match: re.Match) -> bytes | None:
    digits = _extract_digits(match)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits.decode()))
    )
    return digits if luhn_sum % 10 == 0 else None


def _parse_phone(match: re.Match) -> bytes | None:
    digits = _extract_digits(match)
    return digits if 9 <= len(digits) <= 15 else None


# The ``rest`` group is optional so that a non-matching run is scanned once instead of once per character.
_RULES = {
    "email": (
        re.compile(rb"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        _parse_email,
    ),
    "ip": (re.compile(rb"[0-9]+(?P<rest>\.[0-9]+\.[0-9]+\.[0-9]+)?"), _parse_ip),
    "card": (re.compile(rb"[0-9](?:[ -]?[0-9])++"), _parse_card),
    "phone": (re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"), _parse_phone),
}
IDENTIFIER_KINDS = tuple(_RULES)


def find_identifiers(text: bytes) -> Iterator[Identifier]:
    """Yield valid identifiers from each kind's leftmost non-overlapping matches, ordered by kind, then position."""
    for kind, (pattern, parse) in _RULES.items():
        if kind != "email" or b"@" in text:
            for match in pattern.finditer(text):
                if value := parse(match):
                    yield Identifier(kind, *match.span(), value)
