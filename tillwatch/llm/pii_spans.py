"""Rule-based PII matching, candidate span generation, and feature extraction for classifying candidates.

Offsets are in code points, and end offsets are exclusive. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
CANDIDATE_KINDS = (
    "spelled_email",
    "ipv6",
    "account_number",
    "local_phone",
    "national_id",
    "iban",
    "secret",
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Every span contains one of these triggers and stays within one line, so lines without a trigger can be skipped.
_TRIGGER_PATTERN = re.compile(r"[0-9@:=\[({]")
_SPELLED_TRIGGERS = (" dot ", " DOT ")

_NUMBERS = re.compile(r"[0-9]++(?:[ ./()-]{1,3}+[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]+")
_DIGIT_COUNTS = {
    "local_phone": range(7, 15),
    "national_id": (9,),
    "account_number": range(13, 20),
}
_MAX_GROUPS = 6

_AT = r" ?[\[({](?:at|AT)[\])}] ?| at | AT | ?@ ?"
_DOT = r" ?[\[({](?:dot|DOT)[\])}] ?| dot | DOT |\."
_CANDIDATE_PATTERNS = (
    (
        "spelled_email",
        rf"(?<![\w.%+-])(?=([\w.%+-]++(?:{_AT})[\w-]++(?:(?:{_DOT})[\w-]++){{1,8}}))",
    ),
    ("ipv6", r"(?<![\w:])([0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?<!:)"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7})"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7} ?[A-Z0-9]{1,3})"),
    ("secret", r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([\w+/-]{20,}+={0,2})"),
    ("secret", r"[:=] ?[\"']?+([^\s\"',;]{5,80}\w)"),
)
_CANDIDATE_REGEXES = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]

# Cue words that often precede each category of PII, or values that only resemble PII.
CUES = {
    "contact": ("mail", "email", "contact", "write", "correo", "courriel", "kontakt"),
    "network": ("ip", "ipv6", "host", "client", "address", "login"),
    "payment": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "iban",
        "account",
        "konto",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "identity": (
        "ssn",
        "social",
        "passport",
        "taxpayer",
        "insurance",
        "dni",
        "ausweis",
    ),
    "credential": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "passwort",
        "bearer",
    ),
    "harmless": (
        *(
            "order",
            "invoice",
            "isbn",
            "version",
            "serial",
            "part",
            "ref",
            "sku",
            "tracking",
            "total",
            "price",
        ),
        *(
            "commit",
            "sha",
            "checksum",
            "hash",
            "uuid",
            "timestamp",
            "build",
            "date",
            "file",
            "name",
            "url",
        ),
    ),
}
_CUE_SETS = [frozenset(words) for words in CUES.values()]
_WORD = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d"
)
_COUNTED_SUBSTRINGS = (" ", ".", "-", "/", ":", "(", "[", "@", "_", "::", "dot", "DOT")
_CONTEXT_CHARACTERS = 40


def find_rule_based_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers, and international phone numbers.

    Each kind is matched left to right without overlap. A match that fails validation is not retried as a shorter span.
    """
    spans, last_end = [], 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            spans.append(Span("email", start, last_end := domain.end()))
    spans += [
        Span("ip", *match.span())
        for match in _IP.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    ]
    spans += [
        Span("card", *match.span())
        for match in _CARD.finditer(text)
        if _is_card(_digits(match[0]))
    ]
    spans += [
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 9 <= len(_digits(match[0])) <= 15
    ]
    return spans


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that may contain PII."""
    start = 0
    for line in text.split("\n"):
        if _TRIGGER_PATTERN.search(line) or any(
            trigger in line for trigger in _SPELLED_TRIGGERS
        ):
            yield start, line
        start += len(line) + 1


def find_candidate_spans(line: str) -> list[Span]:
    """Find all spans in a line that loosely match a PII format. The spans may overlap."""
    spans = {
        Span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_REGEXES
        for match in pattern.finditer(line)
    }
    for number_match in _NUMBERS.finditer(line):
        groups = [
            group.span() for group in _DIGITS.finditer(line, *number_match.span())
        ]
        for first_group, (start, _) in enumerate(groups):
            n_digits = 0
            for group_start, end in groups[first_group : first_group + _MAX_GROUPS]:
                n_digits += end - group_start
                has_open_paren = (
                    line[start - 1 : start] == "(" and ")" in line[start:end]
                )
                spans.update(
                    Span(kind, start - has_open_paren, end)
                    for kind, counts in _DIGIT_COUNTS.items()
                    if n_digits in counts
                )
    return sorted(spans)


def extract_span_features(line: str, span: Span) -> bytes:
    """Encode a candidate's kind, format, surrounding characters and preceding cue words as one byte per feature."""
    value = line[span.start : span.end]
    before = line[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = line[span.end : span.end + _CONTEXT_CHARACTERS]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    words = _WORD.findall(before.lower())
    features = [
        *(span.kind == kind for kind in CANDIDATE_KINDS),
        *(
            len(value),
            len(set(value)),
            len(digits),
            sum(map(str.islower, value)),
            sum(map(str.isupper, value)),
        ),
        *(len(groups), len(groups[0]), len(groups[len(groups) // 2]), len(groups[-1])),
        *(
            min(map(len, groups)),
            max(map(len, groups)),
            1 + int(digits[0]) if digits else 0,
        ),
        *map(value.count, _COUNTED_SUBSTRINGS),
        *(
            _is_card(digits),
            is_iban(value),
            not value.strip(string.hexdigits),
            bool(_DATE.search(value)),
        ),
        *map(
            _character_class,
            (before[-3:-2], before[-2:-1], before[-1:], after[:1], after[1:2]),
        ),
        *(not cues.isdisjoint(words[-3:]) for cues in _CUE_SETS),
    ]
    return bytes(min(feature, 255) for feature in features)


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether the value is an international bank account number (IBAN) with valid check digits."""
    compact = value.replace(" ", "")
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", compact):
        return False
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_octet(part: str) -> bool:
    return not part[:-3].strip("0") and int(part[-3:]) <= 255


def _digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _character_class(character: str) -> int:
    """Return an ordinal class for the character. Higher classes are less likely to mark a token boundary."""
    if character.isalnum():
        return 5 + character.isdigit()
    return next(
        (
            rank
            for rank, members in enumerate((" \t\r", "\"'=:", "", ".,", "-/_"))
            if character in members
        ),
        2,
    )
