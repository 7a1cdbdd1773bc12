"""Keyed surrogate generation for PII entities, preserving the format of the original mention."""

import hmac
import ipaddress
import random
import unicodedata
from collections.abc import Mapping, Sequence

from tillwatch.llm.entities import iban_check_digits, luhn_check_digit
from tillwatch.llm.names import ALPHABETS, GENDERED_ENDINGS

# After this many collisions, assume the format's value space is saturated and lengthen each retry.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def build_given_name_mapping(
    key: bytes, pools: Mapping[tuple, Sequence[str]]
) -> dict[str, str]:
    """Map each name one-to-one to the next name of the same script and gender in HMAC order."""
    mapping: dict[str, str] = {}
    for group, pool in pools.items():
        names = {name.lower() for name in pool} - mapping.keys()
        if len(names) < 2:
            raise ValueError(
                f"The given names of {group} must include two of their own."
            )
        cycle = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        mapping.update(zip(cycle, [*cycle[1:], cycle[0]]))
    return mapping


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate of the same kind and format, deterministic for a key and attempt."""
    rng = _create_keyed_rng(key, kind, value, attempt)
    extra_length = max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    padding = "0" * extra_length
    match kind:
        case "email":
            user, _, domain = value.rpartition("@")
            domain_name, _, tld = domain.rpartition(".")
            domain_name = _randomise_characters(
                domain_name, _create_keyed_rng(key, "domain", domain)
            )
            return f"{_randomise_characters(user + padding, rng)}@{domain_name}.{tld}"
        case "card":
            payload = value[0] + _randomise_characters(value[1:-1] + padding, rng)
            return payload + luhn_check_digit(payload)
        case "iban":
            account = _randomise_characters(value[4:].lower() + padding, rng).upper()
            return value[:2] + iban_check_digits(value[:2], account) + account
        case "ip" if "." in value and not extra_length:
            return str(ipaddress.IPv4Address(rng.randrange(1 << 24, 224 << 24)))
        case "ip":
            return str(ipaddress.IPv6Address(rng.randrange(1 << 125, 1 << 126)))
        case "surname":
            suffixes = [
                ending for ending in GENDERED_ENDINGS if value[2:].endswith(ending)
            ]
            suffix = max(suffixes, key=len, default="")
            stem = value.removesuffix(suffix)
            return _randomise_characters(stem + stem[:2] * extra_length, rng) + suffix
        case _:
            first_digit = "0" if value[0] == "0" else rng.choice("2345678")
            return first_digit + _randomise_characters(value[1:] + padding, rng)


def match_mention_format(original: str, kind: str, value: str) -> str:
    """Format `value` with the casing or separators of the original mention."""
    if kind in ("given_name", "surname"):
        return value.upper() if original.isupper() else value.title()
    if kind in ("email", "ip"):
        cased = (
            new.upper() if old.isupper() else new for old, new in zip(original, value)
        )
        return "".join(cased) + value[len(original) :]
    characters = iter(value)
    return "".join(
        [*(next(characters) if old.isalnum() else old for old in original), *characters]
    )


def _create_keyed_rng(key: bytes, *parts) -> random.Random:
    return random.Random(
        hmac.digest(key, "\n".join(map(str, parts)).encode(), "sha256")
    )


def _randomise_characters(text: str, rng: random.Random) -> str:
    return "".join(rng.choice(_get_character_class(character)) for character in text)


def _get_character_class(character: str) -> Sequence[str]:
    """Return a character's replacement set: digits, or the vowels or consonants of its script.

    Other alphanumerics fall back to nearby code points in the same Unicode category.
    """
    base_character = unicodedata.normalize("NFD", character)[0]
    for alphabet in ALPHABETS:
        if base_character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    range_start = ord(character) & ~0x1F
    neighbours = map(chr, range(range_start, range_start + 0x20))
    category = unicodedata.category(character)
    return [
        neighbour
        for neighbour in neighbours
        if unicodedata.category(neighbour) == category
    ]
