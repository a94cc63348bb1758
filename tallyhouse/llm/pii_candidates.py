"""Strict PII matching, candidate span generation and feature extraction for candidates.

Every pattern runs in time linear in the text length. Offsets are in code points, with exclusive ends.
"""

import ipaddress
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
STRICT_PII_TYPES = PII_TYPES[:4]
# A text that does not match this pattern cannot contain a strict or candidate span.
PREFILTER_PATTERN = r"[0-9@=:_]|[\[(]at[\])]|AKIA"


class Span(NamedTuple):
    """A character range in a text, tagged with its PII type."""

    kind: str
    start: int
    end: int


# Matches start only at the beginning of a run of leading characters or at the previous match's end.
_STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_KEY_PREFIX = re.compile(r"AKIA|gh[pos]_|[sr]k_live_")
_LOOSE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        (
            "email",
            rf"(?<![\w.%+-])([\w.%+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:{_DOT}[\w-]++)++)",
        ),
        ("ip", r"(?<![\w:])((?:[0-9a-fA-F]{0,4}+:){2,7}[0-9a-fA-F]{1,4})(?![\w:])"),
        ("ip", r"(?<![0-9])((?:[0-9]{1,3}+(?:\.|\[\.\])){3}[0-9]{1,3})(?![0-9])"),
        ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{20,}+={0,2})"),
        ("secret", rf"((?:{_KEY_PREFIX.pattern})[A-Za-z0-9]{{16,}})"),
        ("secret", r"""[=:] ?["']?([^\s"'=:,;]{7,}[^\s"'=:,;.])"""),
    ]
]
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_GROUP_SEPARATOR = re.compile(r"\)?[ ./-]?")
_MAX_DIGIT_GROUPS = 6
_DIGIT_COUNTS_BY_TYPE = {
    "phone": range(7, 16),
    "ssn": range(9, 10),
    "card": range(12, 20),
}
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")

# Keywords that typically precede each PII type, or non-PII ("harmless") numbers and codes.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "address", "server", "client"),
    "card": ("card", "credit", "visa", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
    ),
    "harmless": (
        *("order", "invoice", "total", "price", "ref", "sku", "serial", "isbn", "date"),
        *("version", "build", "commit", "sha", "checksum"),
    ),
}
_CONTEXT_CHARS = 32
_DATE = re.compile(r"(19|20)\d\d([./-])\d\d?\2\d\d?|\d\d?([./-])\d\d?\3(19|20)\d\d")
_NOT_DIGIT = re.compile(r"[^0-9]")
_RUN = re.compile(r"[^\W_]+")
_LETTERS = re.compile(r"[^\W\d_]+")


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each strict pattern that pass validation."""
    for kind, pattern in _STRICT_PATTERNS.items():
        if kind != "email" or "@" in text:
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span())
                for match in matches
                if is_valid(kind, match[0])
            )


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans that could be PII. Candidates may overlap, and most are false positives."""
    spans = [
        Span(kind, *match.span(1))
        for kind, pattern in _LOOSE_PATTERNS
        for match in pattern.finditer(text)
    ]
    for match in _IBAN.finditer(text):
        runs = _RUN.finditer(text, match.start() + 14, match.end(1))
        spans += (Span("iban", match.start(), run.end()) for run in runs)
    return list(dict.fromkeys([*spans, *_find_digit_spans(text)]))


def features(text: str, span: Span) -> list[float]:
    """Extract format and context features for a candidate span."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 2]
    digits = _NOT_DIGIT.sub("", value)
    run_lengths = [len(run) for run in _RUN.findall(value)] or [0]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    nearest_words = _LETTERS.findall(before.lower())[:-4:-1]
    return [
        PII_TYPES.index(span.kind),
        is_valid(span.kind, value),
        len(value),
        len(digits),
        int(digits[0]) if digits else -1,
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        *(
            len(run_lengths),
            run_lengths[0],
            run_lengths[-1],
            min(run_lengths),
            max(run_lengths),
        ),
        *map(value.count, " -./:+("),
        value.count("(") == value.count(")"),
        bool(_DATE.match(value)),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:])),
        *(
            _keyword_proximity_score(nearest_words, CONTEXT_KEYWORDS[category])
            for category in (span.kind, "harmless")
        ),
    ]


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` passes the checksum or range check for its PII type."""
    digits = _NOT_DIGIT.sub("", value)
    match kind:
        case "ip" if ":" in value:
            try:
                return bool(ipaddress.IPv6Address(value))
            except ValueError:
                return False
        case "ip":
            octets = (octet.lstrip("0") for octet in _RUN.findall(value))
            return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        case "card":
            return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return bool(re.fullmatch(r"(?!000|666|9)...(?!00)..(?!0000)....", digits))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "secret":
            return bool(_KEY_PREFIX.match(value))
    return True


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum: double every second digit from the right, then add all resulting digits."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted)


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_digit_spans(text: str) -> Iterator[Span]:
    """Yield spans of adjacent digit groups whose total digit count matches a PII type."""
    window = deque(maxlen=_MAX_DIGIT_GROUPS)
    for group in _DIGIT_GROUP.finditer(text):
        if window and not _GROUP_SEPARATOR.fullmatch(
            text, window[0].end(), group.start()
        ):
            window.clear()
        window.appendleft(group)
        num_digits = 0
        for first_group in window:
            num_digits += len(first_group[1])
            matching_kinds = (
                kind
                for kind, counts in _DIGIT_COUNTS_BY_TYPE.items()
                if num_digits in counts
            )
            yield from (
                Span(kind, first_group.start(), group.end()) for kind in matching_kinds
            )


def _character_class(character: str) -> int:
    if not character.strip():
        return 0
    return (
        1
        if character.isalpha()
        else 5 if character.isdigit() else 2 + (character in "+-./)")
    )


def _keyword_proximity_score(
    nearest_words: list[str], keywords: tuple[str, ...]
) -> int:
    return next(
        (
            3 - distance
            for distance, word in enumerate(nearest_words)
            if word in keywords
        ),
        0,
    )
