"""Regex patterns for English, German, French, Spanish and Russian street addresses."""

from __future__ import annotations

import re

# Street types by language, and the particles that may follow them.
_ENGLISH_STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Terrace Square"
)
_GERMAN_STREET_TYPES = "straße strasse str weg platz allee gasse"
_FRENCH_STREET_TYPES = "rue avenue boulevard impasse allée chemin quai"
_SPANISH_STREET_TYPES = "Calle Avenida Avda Plaza Paseo Camino"
_RUSSIAN_STREET_TYPES = "улица ул проспект переулок"
_PARTICLES = "de des du del la le las los d l д"

GENERIC_WORDS = frozenset(
    f"{_ENGLISH_STREET_TYPES} {_GERMAN_STREET_TYPES} {_FRENCH_STREET_TYPES} {_SPANISH_STREET_TYPES} {_RUSSIAN_STREET_TYPES} {_PARTICLES}".lower().split()
)
# German appends the street type to the street name as a suffix.
GENERIC_SUFFIXES = tuple(_GERMAN_STREET_TYPES.split())


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_NAME_WORD_PATTERN = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]{1,30}"
_STREET_NAME_PATTERN = rf"{_NAME_WORD_PATTERN}(?:[ -]{_NAME_WORD_PATTERN}){{0,2}}"
_HOUSE_NUMBER_PATTERN = r"\d{1,5}[a-zA-Z]?"
# At most three digits: a four-digit number after the street name is more likely a year.
_TRAILING_HOUSE_NUMBER_PATTERN = r"\d{1,3}[a-zA-Z]?"
_PARTICLE_PATTERN = rf"(?:{_regex_alternation(_PARTICLES)}[ '’]){{0,2}}"

_ADDRESS_FORMATS = [
    rf"{_HOUSE_NUMBER_PATTERN} {_STREET_NAME_PATTERN} {_regex_alternation(_ENGLISH_STREET_TYPES)}",
    rf"(?:{_NAME_WORD_PATTERN}-){{0,2}}{_NAME_WORD_PATTERN}(?:{_regex_alternation(_GERMAN_STREET_TYPES)}|[ -]{_regex_alternation(_GERMAN_STREET_TYPES.title())})"
    rf"\.? {_TRAILING_HOUSE_NUMBER_PATTERN}",
    rf"{_HOUSE_NUMBER_PATTERN},? (?i:{_regex_alternation(_FRENCH_STREET_TYPES)}) {_PARTICLE_PATTERN}{_STREET_NAME_PATTERN}",
    rf"{_regex_alternation(_SPANISH_STREET_TYPES)}\.? {_PARTICLE_PATTERN}{_STREET_NAME_PATTERN},? {_TRAILING_HOUSE_NUMBER_PATTERN}",
    rf"{_regex_alternation(_RUSSIAN_STREET_TYPES)}\.? {_STREET_NAME_PATTERN},? (?:д\. ?)?{_TRAILING_HOUSE_NUMBER_PATTERN}",
]
ADDRESS_PATTERN = re.compile(rf"\b({'|'.join(_ADDRESS_FORMATS)})\b")
