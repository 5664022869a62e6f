"""Detect PII and secrets in text using regular expressions, checksums and context."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

# Common given names, one pool per script (Latin, Cyrillic, Greek) and gender (female, then male).
GIVEN_NAMES = tuple(
    tuple(pool.split())
    for pool in (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah "
        "Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Sarah Sophie Susan",
        "Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José "
        "Juan Klaus Louis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей",
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
    )
)
# Honorifics that precede a name.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Mme",
    "Señor",
    "Señora",
    "Sr",
    "Sra",
    "Господин",
    "Госпожа",
)
# Gendered name suffixes. The suffix is preserved and only the stem is replaced.
GENDER_ENDINGS = (
    "a",
    "o",
    "ov",
    "ova",
    "ev",
    "eva",
    "ski",
    "ska",
    "son",
    "dóttir",
    "а",
    "я",
    "ов",
    "ова",
    "ев",
    "ева",
    "ин",
    "ина",
    "ский",
    "ская",
    "вич",
    "вна",
    "ας",
    "ης",
    "ος",
    "α",
    "η",
    "ου",
)

_MIN_STEM_LENGTH = 3
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-ÖØ-ÞΆ-ΩЁА-Я](?:[^\W\d_]|['-][A-ZЁА-Я]){1,40}(?!\w)"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


class Mention(NamedTuple):
    """A detected entity with its character offsets and canonical ``value``."""

    start: int
    end: int
    kind: str
    value: str


def compact(text: str) -> str:
    """Remove all non-alphanumeric characters."""
    return "".join(filter(str.isalnum, text))


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


class Detector(NamedTuple):
    """A regex entity detector.

    ``pattern`` captures the entity. ``hint`` is a cheap prefilter regex: texts that do not match
    it are skipped.
    """

    kind: str
    hint: str
    pattern: str
    canonical: Callable[[str], str] = compact
    is_valid: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[Mention]:
        for match in re.finditer(self.pattern, text):
            if self.is_valid(value := self.canonical(match[match.lastindex])):
                yield Mention(*match.span(match.lastindex), self.kind, value)


# In order of precedence. API key vendor prefixes and phone country codes are not captured, so
# they are preserved.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?<![\w%+-])([\w%+-][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        str.lower,
    ),
    Detector(
        "secret",
        "AKIA|ASIA|gh[opsu]_|sk_live_|xox[abp]-",
        r"\b(?:(?:AKIA|ASIA)([A-Z0-9]{16})\b|(?:gh[opsu]_|sk_live_|xox[abp]-)([A-Za-z0-9-]{20,}))",
        str,
    ),
    Detector(
        "secret",
        "(?i:passw|secret|token|api.?key)",
        r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?"""
        r"""(?:[:=] ?["']([^\s"']{6,})|= ?([^\s"',;&]{6,})|: ?((?=\S{0,64}[0-9])[^\s"',;&]{6,}))""",
        str,
        lambda value: bool(compact(value)),
    ),
    Detector(
        "iban",
        "[A-Z][A-Z][0-9][0-9]",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        is_valid=lambda value: iban_remainder(value) == 1,
    ),
    Detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<!\w)(?<![0-9]\.)([2-6](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3}"
        r"|[0-9]{3}[ -][0-9]{6}[ -][0-9]{5}))\b",
        is_valid=lambda value: luhn_checksum(value) == 0,
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        rf"(?<!\w)(?<![0-9]\.)({_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})(?!\w|\.[0-9])",
        str,
    ),
    Detector(
        "ssn",
        "[0-9]-[0-9][0-9]-[0-9]",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    ),
    Detector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?:(?<!\w)|(?<=\+1))((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b",
    ),
    Detector(
        "phone",
        r"\+[1-9]",
        r"(?<!\w)\+(?:[1-9][0-9]{0,2}[ .-]|[17]|[2-9][0-9])(\(?[0-9](?:[ ()-]{0,2}[0-9]){6,11})\b",
    ),
)


class NameFinder:
    """Detect names by title or known given name, then match their parts anywhere in the text."""

    def __init__(self, given_names: Collection[str]) -> None:
        self.given_names = frozenset(name.lower() for name in given_names)
        title_regex = "|".join(TITLES)
        given_name_regex = "|".join(map(re.escape, given_names))
        self.hint = rf"(?:{title_regex}|{given_name_regex})\.? "
        self.pattern = (
            rf"\b(?:(?:(?:{title_regex})\.? )+({_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{0,2}})"
            rf"|((?:{given_name_regex})(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}))"
        )

    def _mention(self, start: int, part: str) -> Mention:
        name = part.lower()
        if name in self.given_names:
            return Mention(start, start + len(part), "given_name", name)
        suffixes = [
            suffix
            for suffix in GENDER_ENDINGS
            if name[_MIN_STEM_LENGTH:].endswith(suffix)
        ]
        stem = part[: len(part) - max(map(len, suffixes), default=0)]
        return Mention(start, start + len(stem), "name", stem.lower())

    def find(self, text: str) -> Iterator[Mention]:
        names = (match[match.lastindex] for match in re.finditer(self.pattern, text))
        if name_parts := {part.lower() for name in names for part in name.split()}:
            for word in re.finditer(rf"(?<!\w){_CAPITALISED_WORD_PATTERN}", text):
                if word[0].lower() in name_parts:
                    yield self._mention(word.start(), word[0])


def find_mentions(text: str, finders: Sequence[Detector | NameFinder]) -> list[Mention]:
    """Return mentions sorted by position. On overlap, the earlier finder takes precedence."""
    covered, mentions = bytearray(len(text)), []
    for finder in finders:
        for mention in finder.find(text):
            if not any(covered[mention.start : mention.end]):
                covered[mention.start : mention.end] = b"\1" * (
                    mention.end - mention.start
                )
                mentions.append(mention)
    return sorted(mentions)
