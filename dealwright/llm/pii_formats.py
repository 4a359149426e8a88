"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re

# The email and IP patterns also consume runs that are not addresses, which are filtered out later.
# Failing the match instead would make the regex engine retry from every character in the run.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP_PATTERN = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_PATTERN = re.compile("[0-9]")

FORMAT_KINDS = ("email", "ip", "card", "phone")


def format_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each pattern's valid leftmost, non-overlapping matches."""
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span()) for match in EMAIL.finditer(text) if match[1]
        ]
    if DIGIT_PATTERN.search(text):
        spans += [
            ("ip", *m.span())
            for m in IP_PATTERN.finditer(text)
            if m[1] and _is_ipv4_address(m[0])
        ]
        spans += [
            ("card", *m.span())
            for m in CARD_PATTERN.finditer(text)
            if _is_card_number(m[0])
        ]
        spans += [
            ("phone", *m.span()) for m in PHONE.finditer(text) if _is_phone_number(m[0])
        ]
    return spans


def _is_ipv4_address(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(
        len(octet) < 3 or len(octet) == 3 and int(octet) <= 255 for octet in octets
    )


def _is_card_number(number: str) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(DIGIT_PATTERN.findall(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(number: str) -> bool:
    return 10 <= len(DIGIT_PATTERN.findall(number)) <= 15
