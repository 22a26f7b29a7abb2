"""High-precision PII detection using regexes and validators."""

import re
from collections.abc import Iterator

_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def is_card_number(text: str) -> bool:
    """Return whether ``text`` contains 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(_LUHN_DOUBLED_DIGITS[value] for value in values[1::2])
    ) % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


# The optional domain and the lookbehind do not affect the results. They stop the regex engine from
# retrying at every character of a long word or number, which would take quadratic time.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda x: "@" in x,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])+", is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(_extract_digits(x)) <= 15),
}
BASE_KINDS = tuple(_PATTERNS)
# Every valid match contains a digit or "@", so texts without either can be skipped.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass validation."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *m.span()) for m in re.finditer(pattern, text) if is_valid(m[0])
            )
