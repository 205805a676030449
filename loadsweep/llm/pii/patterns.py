"""Regex detection and validation of fixed-format PII."""

from __future__ import annotations

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

# Group 1 marks a candidate. A match without it only consumes a run where none can start, keeping the search linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9]((?:[ -]?[0-9])++)")
_PHONE = re.compile(r"\+[0-9]([ ().0-9-]+[0-9])")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return the ASCII digits in `text`."""
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card(text: str) -> bool:
    """Return whether the digits in `text` have the length and checksum of a card number."""
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    A match that fails validation is not retried with a shorter span.
    """
    has_digit = any(digit in text for digit in "0123456789")
    rules = (
        ("email", _EMAIL, bool, "@" in text),
        ("ip", _IP, _is_ip, has_digit),
        ("card", _CARD, is_card, has_digit),
        ("phone", _PHONE, _is_phone, has_digit),
    )
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid, can_match in rules
        if can_match
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]
