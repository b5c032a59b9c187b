"""Generate keyed surrogate values for PII entities and format them to match the original text."""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from itertools import cycle, islice
from random import Random

from deskmill.llm.entities import NUMERIC_KINDS, iban_remainder, luhn_remainder
from deskmill.llm.names import SCRIPTS, script_of, infer_surname_gender
from deskmill.llm.streets import GENERIC_SUFFIXES, GENERIC_WORDS

# After this many collisions, treat the format as saturated and widen it slightly on each retry.
FORMAT_PRESERVING_ATTEMPTS = 8
# The pool of real given names is small, so fall back to synthetic names after this many attempts.
REAL_NAME_ATTEMPTS = 2

_ADDRESS_PART_PATTERN = re.compile(r"\d+|[^\d ,.'’-]+")


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a canonical surrogate with the same kind, gender, script and format as `value`.

    The result is unpredictable without `key`.
    """
    rng = Random(hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))
    extra_length = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    match kind:
        case "email":
            address, _, tld = value.rpartition(".")
            return f"{_randomize_characters(rng, 'a' * extra_length + address)}.{tld}"
        case "card":
            payload = value[0] + _randomize_characters(rng, value[1:-1])
            return payload + str(
                (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
            )
        case "iban":
            country = value[:2]
            account = _randomize_characters(rng, value[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            return ".".join(
                _random_octet(rng, 0 if extra_length else len(octet))
                for octet in value.split(".")
            )
        case "address":
            return _ADDRESS_PART_PATTERN.sub(
                lambda part: _random_address_part(rng, part[0], extra_length), value
            )
        case "ipv6" | "mac":
            return value[0] + re.sub(
                r"\w", lambda _: f"{rng.randrange(16):x}", value[1:]
            )
        case "secret" if (
            re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) and not value.isdigit()
        ):
            hex_digits = rng.randbytes(len(value) + extra_length).hex()[
                : len(value) + extra_length
            ]
            return hex_digits.upper() if value.isupper() else hex_digits
        case "secret" | "national_id" | "phone":
            return _randomize_characters(rng, value + "0" * extra_length)
    return _random_name(rng, kind, value, attempt)


def apply_original_format(kind: str, original: str, surrogate: str) -> str:
    """Apply the separators and capitalization of the original mention to the surrogate."""
    if kind in (*NUMERIC_KINDS, "iban"):
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if kind == "address":
        parts = iter(_ADDRESS_PART_PATTERN.findall(surrogate))
        return _ADDRESS_PART_PATTERN.sub(
            lambda part: apply_original_format("word", part[0], next(parts)), original
        )
    if original.isupper():
        return surrogate.upper()
    if kind.endswith("name"):
        return surrogate.title()
    uppercase_indices = {i for i, char in enumerate(original) if char.isupper()}
    return "".join(
        char.upper() if i in uppercase_indices else char
        for i, char in enumerate(surrogate)
    )


def _random_octet(rng: Random, n_digits: int) -> str:
    """Return a random IPv4 octet with `n_digits` digits, or of any length if `n_digits` is 0."""
    low, high = {0: (0, 255), 1: (1, 9), 2: (10, 99), 3: (100, 254)}[n_digits]
    return str(rng.randint(low, high))


def _random_address_part(rng: Random, part: str, extra_length: int) -> str:
    """Return a random house number or same-length pronounceable word, preserving street types."""
    if part in GENERIC_WORDS:
        return part
    if part.isdecimal():
        return str(
            rng.randrange(10 ** (len(part) - 1), 10 ** (len(part) + extra_length))
        )
    script = SCRIPTS.get(script_of(part[0]))
    if script is None:
        return _randomize_characters(rng, part)
    suffix = next(filter(part.endswith, GENERIC_SUFFIXES), "")
    alphabets = islice(
        cycle((script.consonants, script.vowels)), len(part) - len(suffix)
    )
    return "".join(map(rng.choice, alphabets)) + suffix


def _random_name(rng: Random, kind: str, value: str, attempt: int) -> str:
    script = SCRIPTS.get(script_of(value[0]))
    if script is None:
        return _randomize_characters(rng, value + value[-1] * (attempt // 2))
    if kind == "surname":
        endings = script.surname_endings[infer_surname_gender(value)]
    else:
        gender = kind.removesuffix("_name")
        if attempt < REAL_NAME_ATTEMPTS and gender in script.given_names:
            return rng.choice(script.given_names[gender].split()).lower()
        endings = script.given_endings[gender]
    alphabets = (script.consonants, script.vowels) * (2 + attempt // 3)
    return "".join(map(rng.choice, alphabets)) + rng.choice(endings.split())


def _randomize_characters(rng: Random, text: str) -> str:
    return "".join(rng.choice(_replacement_characters(char)) for char in text)


def _replacement_characters(character: str) -> str:
    """Return the candidate replacements for a character: same script, case and Unicode category."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character

    def script_and_category(char: str) -> tuple[str, str]:
        return script_of(char), unicodedata.category(char)

    block_start = ord(character) // 64 * 64
    block = map(chr, range(block_start, block_start + 64))
    return "".join(
        char
        for char in block
        if script_and_category(char) == script_and_category(character)
    )
