"""Reference data for detecting and generating personal names, by script and gender."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

FEMALE = "female"
MALE = "male"
UNSTATED = "unstated"

# Honorifics, grouped by the gender they indicate.
_TITLES_BY_GENDER = {
    FEMALE: "Mrs Ms Miss Frau Mme Mlle Madame Sra Srta Señora Госпожа Κυρία",
    MALE: "Mr Sir Herr Herrn Monsieur Sr Señor Господин Κύριος",
    UNSTATED: "Dr Prof Mx",
}
TITLES = {
    title: gender
    for gender, titles in _TITLES_BY_GENDER.items()
    for title in titles.split()
}

# Phrases that precede a person's name.
INTRODUCTIONS = (
    "my name is",
    "full name:",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "je m’appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)


class Script(NamedTuple):
    """A writing system's letters, with common given names and name suffixes by gender."""

    consonants: str
    vowels: str
    given_names: dict[str, str]
    given_endings: dict[str, str]
    surname_endings: dict[str, str]


SCRIPTS = {
    "LATIN": Script(
        consonants="bcdfghjklmnprstvwz",
        vowels="aeiou",
        given_names={
            FEMALE: "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma "
            "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María "
            "Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula",
            MALE: "Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James "
            "Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel "
            "Mohammed Nicolas Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas "
            "William Wolfgang",
        },
        given_endings={FEMALE: "lia na ra", MALE: "ld rt rio", UNSTATED: "n l y"},
        surname_endings={UNSTATED: "son ley berg ton rez mont"},
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрстфх",
        vowels="аеиоу",
        given_names={
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        given_endings={FEMALE: "на лия ра", MALE: "н слав мир", UNSTATED: "ша ня"},
        surname_endings={FEMALE: "нова лева рина нская", MALE: "нов лев рин нский"},
    ),
    "GREEK": Script(
        consonants="βγδθκλμνπρτφχ",
        vowels="αειο",
        given_names={
            FEMALE: "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
            MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        },
        given_endings={FEMALE: "νη ρία", MALE: "νος λης", UNSTATED: "νι"},
        surname_endings={FEMALE: "πούλου νάκη", MALE: "πουλος νάκης"},
    ),
}

GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}


def script_of(letter: str) -> str:
    return unicodedata.name(letter, "UNKNOWN").split()[0]


def infer_surname_gender(surname: str) -> str:
    """Infer gender from the suffix of a Cyrillic or Greek surname; otherwise return `UNSTATED`."""
    match script_of(surname[0]):
        case "CYRILLIC":
            return FEMALE if surname.endswith(("а", "я")) else MALE
        case "GREEK":
            return MALE if surname.endswith("ς") else FEMALE
    return UNSTATED
