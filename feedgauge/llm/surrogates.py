"""Keyed surrogate values that preserve an entity's type, script, gender and format."""

from __future__ import annotations

import hmac
import random
import string
import unicodedata
from collections.abc import Collection, Sequence

from feedgauge.llm.entities import GENDER_ENDINGS, iban_remainder, luhn_checksum

# Vowels and consonants of the Latin, Cyrillic and Greek scripts. Substituting within a class
# keeps names pronounceable.
_PHONETIC_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρτφχψ",
)
# After this many collisions, assume the value space is nearly exhausted and lengthen the surrogate.
_ATTEMPTS_PER_LENGTH = 4
_KINDS_WITH_SEPARATORS = ("phone", "card", "ssn", "iban")


def _same_class_chars(char: str) -> Sequence[str]:
    """Return characters with the same script, case and Unicode category as ``char``."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in alphabet:
            return alphabet
    if not char.isalnum():
        return char

    def get_category_and_script(other: str) -> tuple[str, str]:
        return (
            unicodedata.category(other),
            unicodedata.name(other, "").partition(" ")[0],
        )

    block = range(ord(char) & ~0x3F, (ord(char) | 0x3F) + 1)
    return [
        other
        for other in map(chr, block)
        if get_category_and_script(other) == get_category_and_script(char)
    ]


def _randomize_preserving_format(
    rng: random.Random, text: str, char_classes: Sequence[str] = ()
) -> str:
    def get_candidates(char: str) -> Sequence[str]:
        return next(
            (chars for chars in char_classes if char in chars), None
        ) or _same_class_chars(char)

    return "".join(rng.choice(get_candidates(char)) for char in text)


def _pad_text(text: str, pad_length: int) -> str:
    return text + next(filter(str.isalnum, reversed(text)), "0") * pad_length


def _draw(rng: random.Random, kind: str, value: str, pad_length: int) -> str:
    padded = _pad_text(value, pad_length)
    match kind:
        case "email":
            address, _, tld = value.rpartition(".")
            return f"{_randomize_preserving_format(rng, _pad_text(address, pad_length), _PHONETIC_CLASSES)}.{tld}"
        case "ip":
            range_by_digits = {1: (1, 9), 2: (10, 99), 3: (100, 223)}
            octet_ranges = [
                (1, 254) if pad_length else range_by_digits[len(octet)]
                for octet in value.split(".")
            ]
            return ".".join(str(rng.randint(*bounds)) for bounds in octet_ranges)
        case "card":
            payload = value[0] + _randomize_preserving_format(rng, padded[2:])
            return f"{payload}{-luhn_checksum(payload + '0') % 10}"
        case "iban":
            country = value[:2]
            account = _randomize_preserving_format(rng, padded[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "phone" | "ssn":
            return rng.choice("2345678") + _randomize_preserving_format(rng, padded[1:])
        case "name":
            return _randomize_preserving_format(rng, padded, _PHONETIC_CLASSES)
        case _:
            is_hex = set(value) <= set(string.hexdigits)
            return _randomize_preserving_format(
                rng, padded, ("abcdef", "ABCDEF") if is_hex else ()
            )


class SurrogateGenerator:
    """Generates candidate surrogates. Verifying a guess at the original requires the key."""

    def __init__(self, key: bytes, name_pools: Sequence[Collection[str]]) -> None:
        if not key or any(len(set(pool)) < 2 for pool in name_pools):
            raise ValueError("A key and at least two given names per pool are needed.")
        self.key = key
        # Rotate each pool in HMAC order, so the mapping is one-to-one and no name maps to itself.
        self.given_names = {}
        for pool in name_pools:
            names = sorted({name.lower() for name in pool}, key=self._digest)
            self.given_names.update(zip(names, names[1:] + names[:1]))

    def _digest(self, text: str) -> bytes:
        return hmac.digest(self.key, text.encode(), "sha256")

    def propose(self, kind: str, value: str, attempt: int) -> str:
        """Return the surrogate for an entity's canonical value after ``attempt`` collisions."""
        if kind == "given_name":
            return self.given_names[value]
        rng = random.Random(self._digest(f"{kind}:{attempt}:{value}"))
        while True:
            candidate = _draw(rng, kind, value, attempt // _ATTEMPTS_PER_LENGTH)
            if kind != "name" or not (
                candidate.endswith(GENDER_ENDINGS) or candidate in self.given_names
            ):
                return candidate


def apply_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators or capitalization of the original mention to its surrogate."""
    if kind in _KINDS_WITH_SEPARATORS:
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    case_template = original.ljust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(case_template, surrogate)
    )
