"""All names, numbers, addresses and credentials in these tests are synthetic."""

import ipaddress
import re

import pytest

from dueboard.llm.entities import FEMALE, GIVEN_NAMES, MALE
from dueboard.llm.frames import BROADCAST_ROWS_SETTING
from dueboard.llm.pii import replace_pii
from tests.llm.support import assert_keeps_columns, make_documents
from tests.support.compare import collect_sorted_rows

# Maps each input text to a regex its output must match. Captured groups must not appear in the input.
PII_CASES = {
    "Write to Ana.77@Mail.example.com or ANA.77@mail.example.com!": (
        r"Write to ([A-Z][a-z]{2}\.\d\d@[A-Z][a-z]{3}\.[a-z]{7}\.com) or (?i:\1)!"
    ),
    "пошта: иван@пример.мкд": r"пошта: ([а-я]{4}@[а-я]{6})\.мкд",
    "Call +1 (202) 555-0143, or 202.555.0143": (
        r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}), or \1\.\2\.\3"
    ),
    "4111 1111 1111 1111 = 4111111111111111": r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) = \1\2\3\4",
    "DE89 3704 0044 0532 0130 00": r"(DE\d\d(?: \d{4}){4} \d\d)",
    "id 078-05-1120 at 203.0.113.77.": r"id (\d{3}-\d\d-\d{4}) at (\d{3}\.\d\.\d{3}\.\d\d)\.",
    'token = "0cf1bbc67ab39b2d" 0A:1b:22:33:44:55': (
        r'token = "(\d[a-f]{2}\d[0-9a-f]{12})" (\d[A-F]:\d[a-f](?::\d\d){4})'
    ),
    "ghp_madeUpMadeUpMadeUp00": r"ghp_([a-z]{4}[A-Z][a-zA-Z]{13}\d\d)",
    "Mary Quill met John Quill. Mrs. Quill, or Mary, left Quillon.": (
        r"(\w+) ([A-Z][a-z]+) met (\w+) \2\. Mrs\. \2, or \1, left Quillon\."
    ),
    "Ольга Петрова и Иван Петров": r"(\w+) ([А-Я][а-я]+)ова и (\w+) \2ов",
    "Μαρία Παπαδοπούλου": r"(\w+) ([Α-Ω][α-ω]+)ου",
    "Ms Xiomara O'Hare-Lund and Mr Tobiah Lund": r"Ms (\w+a) (\w+) and Mr (\w+o) (\w+)",
    "[2001:db8::8a2e:7334]:443 via fe80::1c2b": (
        r"\[(\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4})\]:443 via ([a-f]{2}\d\d::\d[a-f]\d[a-f])"
    ),
    "Bearer eyJmadeUpHead.madeUp-Claims.madeUp_Signature.": (
        r"Bearer eyJ([a-zA-Z]{10})\.([a-zA-Z]{6}-[a-zA-Z]{6})\.([a-zA-Z]{6}_[a-zA-Z]{9})\."
    ),
    "-----BEGIN EC PRIVATE KEY-----\nmadeUp+Key\nmadeUp==\n-----END EC PRIVATE KEY-----\n": (
        r"-----BEGIN EC PRIVATE KEY-----\n(\w{6}\+\w{3})\n(\w{6})==\n-----END EC PRIVATE KEY-----\n"
    ),
    "glpat-madeUpMadeUpMadeUp": r"glpat-([a-zA-Z]{18})",
    "From 12 Old Quince Street to 7 Fig Lane.": (
        r"From (\d\d [A-Z][a-z]{2} [A-Z][a-z]{5}) Street to (\d [A-Z][a-z]{2}) Lane\."
    ),
}
PII_FREE_TEXTS = [
    None,
    "",
    "Version 2.0. On 2024-03-01 at 10:30, 1 000 000 paid 3.14159. The Mary rose.",
    "face::add(rows[1::2]) fell 3 points on Wall Street -----BEGIN PUBLIC KEY-----",
]
LONG_TEXT = "filler " * 100_000


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*PII_CASES, *PII_FREE_TEXTS, f"{LONG_TEXT}202-555-0143"]
    return make_documents(
        spark, [*enumerate(texts), *[(None, "202-555-0143")] * 2, (None, "none")]
    )


@pytest.fixture(scope="module")
def replaced(docs):
    return replace_pii(docs, "secret")


@pytest.fixture(scope="module")
def texts(replaced):
    return [text for _, text in collect_sorted_rows(replaced, "doc_id", "text")]


@pytest.mark.parametrize("number", range(len(PII_CASES)))
def test_surrogates_preserve_format_and_coreference(texts, number):
    original, pattern = list(PII_CASES.items())[number]
    match = re.fullmatch(pattern, texts[number])
    assert match, texts[number]
    assert not any(group in original for group in match.groups())


def test_given_names_preserve_script_and_gender(texts):
    latin, cyrillic, greek = (text.split() for text in texts[8:11])
    assert (
        latin[0] in GIVEN_NAMES["latin", FEMALE]
        and latin[3] in GIVEN_NAMES["latin", MALE]
    )
    assert cyrillic[0] in GIVEN_NAMES["cyrillic", FEMALE]
    assert cyrillic[3] in GIVEN_NAMES["cyrillic", MALE]
    assert greek[0] in GIVEN_NAMES["greek", FEMALE]


def test_surrogates_have_valid_check_digits(texts):
    reversed_card = texts[3].split()[-1][::-1]
    iban = texts[4].replace(" ", "")
    assert (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed_card))
        % 10
        == 0
    )
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_keeps_edge_case_rows_and_uses_consistent_surrogates(docs, replaced, texts):
    phone = texts[2].split()[-1].replace(".", "-")
    assert texts[len(PII_CASES) :] == [
        *PII_FREE_TEXTS,
        LONG_TEXT + phone,
        phone,
        phone,
        "none",
    ]
    assert_keeps_columns(replaced, docs)


def test_surrogates_are_unique_in_small_value_space(spark, configure, texts):
    configure(BROADCAST_ROWS_SETTING, 0)
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    docs = make_documents(
        spark, [(1, addresses), (2, addresses[::-1]), (3, "202-555-0143")]
    )
    actual = replace_pii(docs, "another secret", count_column="count")
    (_, forward, count), (_, backward, _), (_, phone, _) = collect_sorted_rows(
        actual, "doc_id", "text", "count"
    )
    surrogates = {str(ipaddress.ip_address(address)) for address in forward.split()}
    assert len(surrogates - set(addresses)) == count == len(addresses)
    assert forward.split() == backward.split()[::-1]
    assert phone != texts[-2]


def test_raises_when_name_has_no_distinct_surrogate(spark):
    names = {("latin", FEMALE): ["Mary", "Sasha"], ("latin", MALE): ["John", "Sasha"]}
    with pytest.raises(ValueError, match="mary"):
        replace_pii(make_documents(spark, [(1, "Mary Quill")]), "secret", names)


def test_handles_empty_input(spark):
    assert replace_pii(make_documents(spark, []), "secret").isEmpty()
