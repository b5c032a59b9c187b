"""Detect personally identifiable information (PII) and secrets in text."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from deskmill.llm.names import GIVEN_NAMES, INTRODUCTIONS, TITLES, UNSTATED
from deskmill.llm.streets import ADDRESS_PATTERN

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = (
    r"(?i:(?:api|access|secret|private)[_ -]?key|token|secret|password|passwd)"
)
_SECRET_PREFIX = r"(?:AKIA|gh[pousr]_|sk-|xox[abps]-|Bearer )"
_TITLE = "|".join(TITLES)
_GIVEN_NAME = "|".join(GIVEN_NAMES)
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTIONS)})"

# Any text containing a mention matches this RE2 pattern, so non-matching texts can be skipped.
PREFILTER_PATTERN = (
    rf"[0-9@]|[a-fA-F:]:[a-fA-F:]|{_SECRET_LABEL}|{_SECRET_PREFIX}"
    rf"|(?:(?:{_TITLE})\.?|{_GIVEN_NAME}|{_INTRODUCTION}) \p{{Lu}}"
)

# Only group 1 is replaced, which preserves labels and country codes. Earlier patterns win overlaps.
_PATTERNS = [
    ("email", re.compile(r"(?<![\w.%+-])([\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})")),
    *(
        (kind, re.compile(pattern, re.ASCII))
        for kind, pattern in [
            ("secret", rf"""{_SECRET_LABEL}["']? ?[:=] ?["']([^\s"']{{6,}})["']"""),
            (
                "secret",
                rf"{_SECRET_LABEL}[^\w\n]{{1,16}}((?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}})",
            ),
            ("secret", rf"\b{_SECRET_PREFIX}([\w-]{{16,}}(?:\.[\w-]+)*)"),
            ("iban", r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?)\b"),
            (
                "card",
                r"\b(?<!\d\.)(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
            ),
            ("national_id", r"\b(\d{3}-\d\d-\d{4})\b"),
            ("ipv4", rf"\b(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})\b(?!\.\d)"),
            ("mac", r"(?<![\w:])((?:[\da-fA-F]{2}:){5}[\da-fA-F]{2})(?![\w:])"),
            ("ipv6", r"(?<![\w:])((?:[\da-fA-F]{0,4}:){2,7}[\da-fA-F]{1,4})(?![\w:])"),
            (
                "phone",
                r"(?<![\w+])((?:\(\d{3}\)[^\w\n]{0,5}|\d{3}[ .-])\d{3}[ .-]\d{4})\b",
            ),
            (
                "phone",
                r"(?<!\w)\+(?:[17]|\d{2,3}?)[ .-]?(\(?\d(?:[ .()-]{0,2}\d){6,11})\b",
            ),
        ]
    ),
    ("address", ADDRESS_PATTERN),
]

_NAME_WORD = r"[^\W\d_a-z][^\W\d_]*(?:['’-][^\W\d_a-z][^\W\d_]*)*"
_NAME_WORDS = re.compile(rf"\b{_NAME_WORD}")
_TITLED_NAME = re.compile(
    rf"\b({_TITLE})\.? (?:(?:{_TITLE})\.? )*({_NAME_WORD})(?: ({_NAME_WORD}))?"
)
_FULL_NAME = re.compile(rf"\b({_GIVEN_NAME})(?= (?:[A-Z]\. )?({_NAME_WORD}))")
_INTRODUCED_NAME = re.compile(rf"\b{_INTRODUCTION} ({_NAME_WORD})(?: ({_NAME_WORD}))?")
_WORD_PAIR = re.compile(rf"\b({_NAME_WORD})(?= ({_NAME_WORD}))")
_MAILBOX_NAME = re.compile(r"\b([^\W\d_]+)[._]([^\W\d_]+)\d*@")

NUMERIC_KINDS = ("card", "national_id", "phone")


class Mention(NamedTuple):
    """A detected entity: its character span, its `kind` and its normalized `value`."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in `text`, sorted by position."""
    covered, mentions = bytearray(len(text)), []
    for kind, (start, end) in (*_find_pattern_matches(text), *_find_names(text)):
        value = normalize_entity(kind, text[start:end])
        if _is_plausible(kind, value) and not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            mentions.append(Mention(start, end, kind, value))
    return sorted(mentions)


def normalize_entity(kind: str, raw_value: str) -> str:
    """Return the canonical form of an entity, so that formatting variants compare equal."""
    if kind in (*NUMERIC_KINDS, "iban"):
        return "".join(filter(str.isalnum, raw_value))
    return raw_value if kind == "secret" else raw_value.lower()


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_plausible(kind: str, value: str) -> bool:
    match kind:
        case "card":
            # Accept any 16-digit number, since a mistyped card number may fail the checksum.
            return len(value) == 16 or luhn_remainder(value) == 0
        case "iban":
            return iban_remainder(value) == 1
        case "ipv6":
            try:
                return ipaddress.IPv6Address(value).packed[0] >= 0x20
            except ValueError:
                return False
    return any(map(str.isalnum, value))


def _find_pattern_matches(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    for kind, pattern in _PATTERNS:
        yield from ((kind, match.span(1)) for match in pattern.finditer(text))


def _find_names(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """Yield the kind and span of every occurrence of a word identified as a person's name.

    Names are identified by a title, a known given name, an introduction or a matching email address
    anywhere in the text.
    """

    def is_name(word: str | None) -> bool:
        return bool(word) and len(word) > 1 and word[0].isupper() and word not in TITLES

    kind_by_name = {}
    for title, first, second in _TITLED_NAME.findall(text):
        if is_name(first) and is_name(second):
            kind_by_name.setdefault(
                first.lower(), f"{GIVEN_NAMES.get(first, TITLES[title])}_name"
            )
            kind_by_name.setdefault(second.lower(), "surname")
        elif is_name(first):
            kind_by_name.setdefault(first.lower(), "surname")
    for given_name, next_word in _FULL_NAME.findall(text):
        if is_name(next_word):
            kind_by_name[given_name.lower()] = f"{GIVEN_NAMES[given_name]}_name"
            kind_by_name.setdefault(next_word.lower(), "surname")
    for first, second in (
        *_INTRODUCED_NAME.findall(text),
        *_find_names_in_emails(text),
    ):
        if is_name(first):
            kind_by_name.setdefault(
                first.lower(), f"{GIVEN_NAMES.get(first, UNSTATED)}_name"
            )
            if is_name(second):
                kind_by_name.setdefault(second.lower(), "surname")
    for match in _NAME_WORDS.finditer(text if kind_by_name else ""):
        if kind := kind_by_name.get(match[0].lower()):
            yield kind, match.span()


def _find_names_in_emails(text: str) -> Iterator[tuple[str, str]]:
    """Yield capitalized word pairs that match an email such as `first.second@` or `f.second@`."""
    mailboxes = set(_MAILBOX_NAME.findall(text.lower() if "@" in text else ""))
    for first, second in _WORD_PAIR.findall(text if mailboxes else ""):
        if any(
            (prefix.lower(), second.lower()) in mailboxes
            for prefix in (first, first[0])
        ):
            yield first, second
