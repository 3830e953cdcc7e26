"""Linear-time PII detection using regular expressions and digit validation."""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# PII entity types. This order breaks ties between spans with the same start offset.
KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "ssn",
    "secret",
    "name",
    "address",
    "birthdate",
)
PATTERN_KINDS = KINDS[:4]

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors a match to the start of a digit run, so long runs are scanned only once.
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile(r"[^0-9]+")
# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """An entity span covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def extract_digits(text: str) -> str:
    return _NON_DIGIT_RE.sub("", text)


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid number."""
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)))
        % 10
    )


def fits_a_byte(number: str) -> bool:
    significant_digits = number.lstrip("0")
    return (len(significant_digits), significant_digits) <= (3, "255")


def pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and drop any that fail validation."""
    return sort_spans(
        [
            *_find_email_spans(text),
            *_find_valid_spans(
                "ip",
                _IP_RE,
                text,
                lambda match: all(map(fits_a_byte, match.split("."))),
            ),
            *_find_valid_spans("card", _CARD_RE, text, _is_card_number),
            *_find_valid_spans(
                "phone",
                _PHONE_RE,
                text,
                lambda match: 10 <= len(extract_digits(match)) <= 15,
            ),
        ]
    )


def _is_card_number(match: str) -> bool:
    digits = extract_digits(match)
    return 14 <= len(digits) <= 19 and luhn_checksum(digits) == 0


def _find_valid_spans(
    kind: str, pattern: re.Pattern, text: str, is_valid: Callable[[str], bool]
) -> list[Span]:
    return [
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each domain to avoid rescanning long words."""
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()
