"""Regex matching for certain and candidate PII spans. Every search runs in time linear in the text length."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "iban", "ssn", "secret", "birthdate", "address", "name")

_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}+"

# Titles that precede a name.
TITLE = r"(?:Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra)\.?"

# Permissive candidate patterns, applied only to lines that contain a digit.
_NUMERIC_FORMS = {
    "ip": r"(?<![\w.:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!\w)",
    "card": r"(?<!\w)[0-9](?:[ -]?[0-9]){12,18}(?!\w)",
    "phone": r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?!\w)",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
    "birthdate": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "address": rf"\b[0-9]{{1,5}}[A-Za-z]?(?: {_CAPITALISED}){{2,4}}\b",
}
_NUMERIC_PATTERNS = {kind: re.compile(regex) for kind, regex in _NUMERIC_FORMS.items()}
_OBFUSCATED_EMAIL_MARKERS = ("[at]", "(at)", " dot ")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )"
    r"[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,5}"
)
_FULL_NAME = re.compile(rf"{_CAPITALISED}(?: [A-Z]\.)?(?: {_CAPITALISED}){{1,3}}\b")
_TITLED_NAME = re.compile(rf"{TITLE}(?: {_CAPITALISED}){{1,3}}\b")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


_CERTAIN_NUMERIC_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the certain spans and the candidate spans that do not overlap them.

    A certain span is a leftmost-longest match that passes validation for its kind. Matches that fail validation are
    not rescanned for a shorter match. Certain spans of different kinds may overlap.
    """
    lines = list(_find_lines_with_digits(text))
    certain = list(_find_emails(text))
    for kind, (pattern, is_valid) in _CERTAIN_NUMERIC_RULES.items():
        certain += (
            span
            for span in _find_matches(kind, pattern, text, lines)
            if is_valid(text[span.start : span.end])
        )

    full_range = [(0, len(text))]
    candidates = [
        *_find_matches("name", _TITLED_NAME, text, full_range),
        *_find_matches("name", _FULL_NAME, text, full_range),
    ]
    if any(marker in text for marker in _OBFUSCATED_EMAIL_MARKERS):
        candidates += _find_matches("email", _OBFUSCATED_EMAIL, text, full_range)
    for kind, pattern in _NUMERIC_PATTERNS.items() if lines else ():
        candidates += _find_matches(kind, pattern, text, lines)
    coverage = SpanCoverage(text, certain)
    return certain, [span for span in candidates if coverage.is_free(span)]


class SpanCoverage:
    """Tracks which characters of a text are covered by spans."""

    def __init__(self, text: str, spans: list[Span]):
        self._taken = bytearray(len(text))
        for span in spans:
            self.take(span)

    def take(self, span: Span) -> None:
        self._taken[span.start : span.end] = b"\1" * (span.end - span.start)

    def is_free(self, span: Span) -> bool:
        return self._taken.find(1, span.start, span.end) < 0


def _find_matches(
    kind: str, pattern: re.Pattern, text: str, regions: list[tuple[int, int]]
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for region in regions
        for match in pattern.finditer(text, *region)
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each ``@``, as matching the local part first is quadratic on long words."""
    lower_bound = 0
    for host in _MAIL_HOST.finditer(text):
        start = lower_bound + len(
            text[lower_bound : host.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        lower_bound = host.start() + 1
        if start < host.start():
            lower_bound = host.end()
            yield Span("email", start, lower_bound)


def _find_lines_with_digits(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while digit := _DIGIT.search(text, end):
        start = text.rfind("\n", 0, digit.start()) + 1
        end = text.find("\n", digit.end())
        end = len(text) if end < 0 else end
        yield start, end
