"""Noisy labeling functions that vote on whether a candidate span is PII: positive (1), negative (-1) or abstain (0)."""

from __future__ import annotations

import ipaddress
import re
from typing import NamedTuple

from farelane.llm.pii_patterns import TITLE, Span, extract_digits, passes_luhn

CONTEXT_WORDS = 4
_CONTEXT_CHARACTERS = 60
_WORD = re.compile(r"[^\W\d_]+")
_REPEATS = re.compile(r"(.)\1+")


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common formats for each kind of PII.
COMMON_FORMATS = {
    "email": re.compile(r".+(?:[\[(]at[\])]| dot ).+"),
    "ip": re.compile(r"[0-9a-f]{4}:[0-9a-f:]{4,}", re.IGNORECASE),
    "card": re.compile(r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    "phone": re.compile(
        r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d(?:[ .]\d\d){4}"
    ),
    "iban": re.compile(r"\w{4}(?: \w{4}){3,}(?: \w+)?"),
    "ssn": re.compile(r"\d{3}-\d{2}-\d{4}"),
    "name": re.compile(rf"{TITLE} .+|\w+ [A-Z]\. \w+"),
}
# Common given names, surnames and street suffixes.
GIVEN_NAMES = _word_set(
    "adam ahmed alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily "
    "emma fatima hans james jane jean jennifer john jose juan julia karen klaus laura linda luis lukas maria marie "
    "mary michael mohammed nicolas olivia patricia paul peter pierre priya richard robert sarah sophie susan thomas "
    "wei william"
)
SURNAMES = _word_set(
    "anderson becker bernard brown chen davis doe dubois dupont fernandez fischer garcia gonzalez johnson jones "
    "khan kim lee lopez martin martinez meyer miller moreau müller nguyen patel rodriguez schmidt schneider singh "
    "smith taylor wang weber williams wilson"
)
STREET_WORDS = _word_set(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
)
# Common top-level domains, and prefixes of card numbers, IBANs and access keys.
MAIL_DOMAINS = _word_set("com de edu es fr gov info io net org uk")
KNOWN_PREFIXES = {
    "card": ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "iban": (
        "AT",
        "BE",
        "CH",
        "DE",
        "DK",
        "ES",
        "FI",
        "FR",
        "GB",
        "IE",
        "IT",
        "NL",
        "NO",
        "PL",
        "PT",
        "SE",
    ),
    "secret": ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-"),
}
# Words that suggest a capitalised phrase is not a person's name.
NON_PERSON_WORDS = _word_set(
    "a and bank church city college commons company county foundation general hospital hotel institute licence license "
    "museum national new of park public reserved rights river school software state states the united university "
    "version"
)
# Context keywords that precede each kind of PII, and those that precede non-sensitive identifiers.
CUES = {
    "email": _word_set("contact correo courriel email mail reach write"),
    "ip": _word_set("client host ip ipv server"),
    "card": _word_set(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa"
    ),
    "phone": _word_set(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "iban": _word_set("account bank iban konto transfer"),
    "ssn": _word_set("passport security ssn taxpayer"),
    "secret": _word_set("apikey bearer credential key passwd password secret token"),
    "birthdate": _word_set("birth birthday born dob geboren nacimiento naissance"),
    "address": _word_set("address deliver live lives resides ship"),
    "name": _word_set("contact dear name patient regards signed sincerely"),
}
NEGATIVE_CUES = _word_set(
    "build checksum commit hash invoice isbn order part release revision serial sku tracking version"
)


class Candidate(NamedTuple):
    """A candidate span's text and context. ``before`` and ``after`` hold lowercased words from the same line."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]
    embedded: bool

    @classmethod
    def of(cls, text: str, span: Span) -> Candidate:
        left = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].rpartition(
            "\n"
        )[2]
        right = text[span.end : span.end + _CONTEXT_CHARACTERS].partition("\n")[0]
        value = text[span.start : span.end]
        words, before, after = (
            _WORD.findall(part.lower()) for part in (value, left, right)
        )
        is_embedded = any(
            re.match(r"[./-]?\w", context) for context in (left[::-1], right)
        )
        return cls(
            span.kind, value, words, before[-CONTEXT_WORDS:], after[:1], is_embedded
        )

    def traits(self) -> list[str]:
        """Return the shape, length and context word features that the classifier uses alongside the votes."""
        shape = "".join(map(_character_shape, self.value[:40]))
        return [
            "shape:" + _REPEATS.sub(r"\1", shape)[:12],
            f"length:{min(len(self.value), 64)}",
            *(f"before:{word}" for word in self.before[-2:]),
            *(f"after:{word}" for word in self.after),
        ]


def usual_form(candidate: Candidate) -> int:
    pattern = COMMON_FORMATS.get(candidate.kind)
    return int(bool(pattern and pattern.fullmatch(candidate.value)))


def check_digits(candidate: Candidate) -> int:
    """Validate the checksum or format, if any. Checks that random values often pass never cast a positive vote."""
    value = candidate.value
    digits = extract_digits(candidate.value)
    match candidate.kind:
        case "card":
            return 1 if passes_luhn(digits) else -1
        case "iban":
            number = "".join(
                str(int(character, 36))
                for character in (value[4:] + value[:4]).replace(" ", "")
            )
            return 1 if int(number) % 97 == 1 else -1
        case "ip":
            return 0 if _is_ip_address(value) else -1
        case "phone":
            return 0 if 7 <= len(digits) <= 12 else -1
        case "ssn":
            return -1 if digits.startswith(("000", "666", "9")) else 0
    return 0


def placeholder(candidate: Candidate) -> int:
    digits = extract_digits(candidate.value)
    return -1 if len(digits) >= 7 and len(set(digits)) == 1 else 0


def known_beginning(candidate: Candidate) -> int:
    if candidate.kind == "name":
        return int(not GIVEN_NAMES.isdisjoint(candidate.words[:-1]))
    if candidate.value.startswith(KNOWN_PREFIXES.get(candidate.kind, ())):
        return 1
    return -1 if candidate.kind == "card" else 0


def known_ending(candidate: Candidate) -> int:
    suffixes = {"name": SURNAMES, "address": STREET_WORDS, "email": MAIL_DOMAINS}.get(
        candidate.kind, frozenset()
    )
    return int(not suffixes.isdisjoint(candidate.words[-1:]))


def impersonal_word(candidate: Candidate) -> int:
    return (
        -1
        if candidate.kind == "name"
        and not (NON_PERSON_WORDS | STREET_WORDS).isdisjoint(candidate.words)
        else 0
    )


def cue_before(candidate: Candidate) -> int:
    return int(not CUES[candidate.kind].isdisjoint(candidate.before))


def counter_cue_before(candidate: Candidate) -> int:
    return -int(not NEGATIVE_CUES.isdisjoint(candidate.before[-2:]))


def part_of_something_longer(candidate: Candidate) -> int:
    return -int(candidate.embedded)


def _character_shape(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


REGEX_LABELERS = (usual_form, check_digits, placeholder)
GAZETTEER_LABELERS = (known_beginning, known_ending, impersonal_word)
CONTEXT_LABELERS = (cue_before, counter_cue_before, part_of_something_longer)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
