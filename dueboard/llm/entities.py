"""PII detection patterns, written as Java regular expressions for Spark SQL functions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

GivenNames = Mapping[tuple[str, str], Sequence[str]]

FEMALE, MALE = "female", "male"

# Common given names by script and gender. Callers pass fuller lists for their own languages.
GIVEN_NAMES: GivenNames = {
    (
        "latin",
        FEMALE,
    ): """Alice Amanda Amelia Ana Anna Barbara Camille Carmen Charlotte Chloé Claire
        Claudia Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia
        Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Olivia
        Patricia Priya Rachel Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        MALE,
    ): """Ahmed Alexander Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel
        David Edward François George Hans Henry Ivan Jacques James Javier John José Joseph Juan
        Jürgen Kevin Klaus Luis Marco Matthew Michael Miguel Mohammed Nicolas Oliver Paul Pedro
        Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        FEMALE,
    ): """Ана Анастасия Анна Билјана Весна Екатерина Елена Ирина Марија Марина
        Мария Наталья Ольга Светлана Татьяна Юлия""".split(),
    (
        "cyrillic",
        MALE,
    ): """Александар Александр Алексей Андрей Борис Владимир Горан Дмитрий Зоран
        Иван Марко Михаил Никола Николай Петар Сергей""".split(),
    (
        "greek",
        FEMALE,
    ): "Άννα Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        MALE,
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics, keyed by the gender they indicate.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra г-жа госпожа κυρία".split(),
    MALE: "Mr Herr Monsieur Señor Sr г-н господин κύριος".split(),
    None: "Dr Prof д-р".split(),
}

ALPHANUMERIC = r"[\p{L}\p{N}]"
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"

# Surname suffixes that indicate origin and gender.
SURNAME_SUFFIX_PATTERN = r"(?<=\p{L}{3})(?:[oe]va?|sk[aiy]|ić|[ое]ва?|ина?|[ое]вич|[ое]вна|ск(?:ая|ий|а|и)|ος|ου|ης)$"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"

# Access key prefixes of well-known services.
_KEY_PREFIX = r"(?:AKIA|AIza|gh[opsu]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abp]-)"

# Header and footer lines of a PEM-encoded private key.
_PRIVATE_KEY_HEADER = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
_PRIVATE_KEY_FOOTER = "-----END [A-Z ]{0,20}PRIVATE KEY-----"

# Street types that follow the street name.
_STREET_SUFFIX = r" (?:Avenue|Boulevard|Drive|Lane|Road|Street)"


class Identifier(NamedTuple):
    """A PII ``pattern``, with patterns for the non-identifying ``prefix`` and ``suffix`` of a match."""

    pattern: str
    prefix: str = "^"
    suffix: str = "$"


# Order matters: patterns are tried from first to last.
IDENTIFIERS = {
    "email": Identifier(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        suffix=r"\.\p{L}+$",
    ),
    "iban": Identifier(
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?"
    ),
    "card": Identifier(r"(?<!\d\.)\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})"),
    "national_id": Identifier(r"\d{3}-\d\d-\d{4}"),
    "ipv4": Identifier(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    # Compressed addresses must start with an in-use prefix, since "::" is common in source code.
    "ipv6": Identifier(
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|(?=[23]|(?i:f[cde]))\p{{XDigit}}{{4}}:(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}}"
    ),
    "mac": Identifier(r"(?:\p{XDigit}{2}:){5}\p{XDigit}{2}"),
    "phone": Identifier(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\d){7,11}(?!\.\d)|\d{3} \d{3} \d{4}",
        prefix=r"^\+\d{1,3}(?=\D|\d{10}$)",
    ),
    "secret": Identifier(rf"{_KEY_PREFIX}[\w-]{{16,}}+", prefix=f"^{_KEY_PREFIX}"),
    "web_token": Identifier(r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", prefix="^eyJ"),
    "private_key": Identifier(
        rf"{_PRIVATE_KEY_HEADER}[A-Za-z\d+/=\s]++{_PRIVATE_KEY_FOOTER}",
        prefix=f"^{_PRIVATE_KEY_HEADER}",
        suffix=f"{_PRIVATE_KEY_FOOTER}$",
    ),
    "street_address": Identifier(
        rf"\d{{1,5}}+(?: {NAME}){{1,3}}?{_STREET_SUFFIX}", suffix=f"{_STREET_SUFFIX}$"
    ),
}

# A secret that is recognizable only by the preceding keyword, e.g. password = "...".
ASSIGNED_SECRET_PATTERN = (
    r"(?=[\w+/-]{8})(?=[a-zA-Z_+/-]{0,64}+\d)"
    r"(?<=(?i:token|secret|password|passwd|key)[\"']? ?[=:] ?[\"']?)[\w+/-]++"
)

ANY_IDENTIFIER_PATTERN = "|".join(
    [
        *(identifier.pattern for identifier in IDENTIFIERS.values()),
        ASSIGNED_SECRET_PATTERN,
    ]
)

# Every identifier contains or follows one of these markers, which are much cheaper to search for.
IDENTIFIER_PREFILTER_PATTERN = rf"[\d@:]|{_KEY_PREFIX}|eyJ|-----BEGIN"

WORD_START = rf"(?<!{ALPHANUMERIC})"
WORD_END = rf"(?!{ALPHANUMERIC})"


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of the given words."""
    return f"(?:{'|'.join(map(re.escape, words))})"


def all_titles() -> list[str]:
    """Return the honorifics for all genders."""
    return [title for titles in TITLES.values() for title in titles]


def person_pattern(given_names: GivenNames) -> str:
    """Build a regex that matches person names.

    A match is either a title followed by one or two names, or a known given name followed by an
    optional middle name and a surname.
    """
    given_name = any_word_pattern(
        name for names in given_names.values() for name in names
    )
    middle_name = rf"(?:{given_name}|\p{{Lu}}\.|\p{{Lu}}\p{{Ll}}+(?:вич|вна))"
    title_initials = "".join(sorted({title[0] for title in all_titles()}))
    return (
        rf"(?=[\p{{Lu}}{title_initials}]){WORD_START}(?:"
        rf"(?:{any_word_pattern(all_titles())}\.? ){{1,3}}{NAME}(?: {middle_name}(?= {NAME}))?(?: {NAME})?"
        rf"|(?=\p{{L}}++ \p{{Lu}})({given_name}) (?!\1{WORD_END})(?:{middle_name} )?{NAME}"
        rf"){WORD_END}"
    )
