"""Detection of personally identifiable information (PII) in a single text."""

import ipaddress
import itertools
import re
from collections.abc import Container, Iterator
from typing import NamedTuple

import regex

from tillwatch.llm.names import ARTICLES, COMMON_WORDS, NON_PERSON_WORDS, TITLES

_EMAIL = re.compile(
    r"(?<![\w%+-])[\w%+-][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}"
)

# Group names are entity kinds. Country calling codes are not captured, as they are not PII.
_NUMBERS = regex.compile(
    r"""(?<!\w|\d[.-]) (?:
        (?P<iban> [A-Z]{2}\d\d (?:\ ?[A-Z\d]{4}){2,7} (?:\ ?\d{1,3})? )
      | (?P<card> \d{13,19} | \d{4}(?:[ -]\d{4}){3} | \d{4}[ -]\d{6}[ -]\d{5} )
      | (?P<ssn> \d{3}-\d\d-\d{4} )
      | (?P<ip> \d{1,3}(?:\.\d{1,3}){3} | [\da-fA-F]{4}(?::[\da-fA-F]{0,4}){2,7} )
      | (?:\+?1[ .-]?)? (?P<phone> \(\d{3}\)\ ?\d{3}[ .-]\d{4} | \d{3}[.-]\d{3}[.-]\d{4} )
      | \+(?:\d{1,3}[ .-]|[17]|\d\d) (?P<phone> \(?\d (?:\)?[ .-]?\d){6,11} )
      | (?P<phone> [2-9]\d\d-\d\d(?!00)\d\d )
    ) (?!\w|[.-]\d)""",
    regex.VERBOSE | regex.ASCII,
)
_DIGIT = re.compile("[0-9]")

_NAME = r"\b\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_NAME_AND_NEXT = regex.compile(rf"({_NAME})(?=(\.?) ({_NAME}))")
_CAPITALISED = regex.compile(rf"{_NAME}|\b\p{{Lu}}{{2,}}\b")

# Initials and particles may appear between the words of a name.
_NAME_CONNECTOR = r" (?:(?:\p{Lu}\.|bin|d[aei]|de[lnr]|dos|v[ao]n) ){0,2}"
_NAME_SEQUENCE = regex.compile(
    rf"(?P<word>{_NAME})(?:{_NAME_CONNECTOR}(?P<word>{_NAME})\b)+"
)
_AFTER_ARTICLE = regex.compile(rf"(?<=(?i:\b(?:{'|'.join(sorted(ARTICLES))})) )")
_LOWER_CASE = regex.compile(r"(?<!\S)\p{Ll}++(?=[.,;:!?]?(?!\S))")
_NAME_STOPWORDS = ARTICLES | COMMON_WORDS | TITLES


class Mention(NamedTuple):
    """An entity's span in code points. All its surface forms share one normalised `value`."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str, given_names: Container[str]) -> list[Mention]:
    """Return PII mentions in text order. On overlap, keep the earliest, then the longest."""
    spans = [
        *_find_emails(text),
        *_find_numeric_identifiers(text),
        *_find_names(text, given_names),
    ]
    mentions: list[Mention] = []
    for mention in sorted(spans, key=lambda span: (span.start, -span.end)):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    products = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(sum(divmod(product, 10)) for product in products) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _find_emails(text: str) -> Iterator[Mention]:
    for match in _EMAIL.finditer(text) if "@" in text else ():
        yield Mention(*match.span(), "email", match[0].lower())


def _find_numeric_identifiers(text: str) -> Iterator[Mention]:
    for match in _NUMBERS.finditer(text) if _DIGIT.search(text) else ():
        kind = match.lastgroup
        if value := _normalise_and_validate(kind, match[kind]):
            yield Mention(*match.span(kind), kind, value)


def _normalise_and_validate(kind: str, raw_value: str) -> str | None:
    if kind == "ip":
        try:
            return str(ipaddress.ip_address(raw_value))
        except ValueError:
            return None
    value = "".join(filter(str.isalnum, raw_value))
    if kind == "card" and (
        value[0] not in "23456" or value[-1] != luhn_check_digit(value[:-1])
    ):
        return None
    if kind == "iban" and value[2:4] != iban_check_digits(value[:2], value[4:]):
        return None
    return value


def _find_names(text: str, given_names: Container[str]) -> Iterator[Mention]:
    """Detect names from titles, given names and casing, and yield every capitalised occurrence."""
    names = set(_find_capitalised_name_words(text))
    titled_name = None
    for first, full_stop, second in _NAME_AND_NEXT.findall(text):
        first, second = first.lower(), second.lower()
        if (
            (first in given_names or first == titled_name)
            and not full_stop
            and first != second
        ):
            names.update((first, second))
        if titled_name := second if first in TITLES and second not in TITLES else None:
            names.add(titled_name)
    for match in _CAPITALISED.finditer(text) if names else ():
        if (word := match[0].lower()) in names:
            yield Mention(
                *match.span(), "given_name" if word in given_names else "surname", word
            )


def _find_capitalised_name_words(text: str) -> Iterator[str]:
    """Yield words from runs of two or more capitalised words, even if they are in no name list.

    Skip runs that follow an article, end in one of `NON_PERSON_WORDS`, or contain only words that
    also appear in lower case in the text, which suggests a heading.
    """
    lowercase_words = None
    for match in _NAME_SEQUENCE.finditer(text):
        tokens = zip(match.starts("word"), map(str.lower, match.captures("word")))
        for is_stopword, run in itertools.groupby(
            tokens, lambda tok: tok[1] in _NAME_STOPWORDS
        ):
            starts, words = zip(*run)
            is_non_person = words[-1] in NON_PERSON_WORDS or _AFTER_ARTICLE.match(
                text, starts[0]
            )
            if is_stopword or is_non_person or len(set(words)) < 2:
                continue
            if lowercase_words is None:
                lowercase_words = set(_LOWER_CASE.findall(text))
            if not lowercase_words.issuperset(words):
                yield from words
