"""Detect personally identifiable information (PII) and secrets in text."""

from collections.abc import Iterator, Mapping
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import regex

from tastemap.llm.names import (
    INTRODUCTIONS,
    GIVEN_NAME_TO_KIND,
    TITLES,
    inflect_family_name,
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NUMBER_START = r"(?<![\p{L}0-9_]|[0-9][.,-])"
_NUMBER_END = r"(?![\p{L}0-9_]|[.,-][0-9])"
# Each alternative's named group is the span to replace. Earlier alternatives take precedence.
_STRUCTURED_PII_PATTERN = regex.compile(
    rf"""
      (?<!\w) (?P<email> \w [\w.+-]{{0,63}} @ (?:[\w-]{{1,63}}\.){{1,8}} \p{{L}}{{2,24}} )
    | (?i: token | secret | passw(?:or)?d | api[_-]?key | access[_-]?key ) ["']?\ ?[:=]\ ?["']?
      (?P<secret> (?=[\w+/-]{{0,200}}[0-9]) [A-Za-z0-9_+/-]{{8,}} )
    | \b (?: AKIA | gh[pousr]_ | xox[abp]- | sk[-_] ) (?P<secret> [A-Za-z0-9_-]{{16,}} )
    | \b (?P<iban> [A-Z]{{2}} [0-9]{{2}} (?:\ ?[A-Z0-9]{{4}}){{2,7}} (?:\ ?[0-9]{{1,3}})? ) \b
    | (?<![\w:]) (?P<ipv6> [0-9A-Fa-f]{{3,4}} (?: ::? [0-9A-Fa-f]{{1,4}} ){{2,7}} ) (?!\w)
    | (?=[0-9+(]) {_NUMBER_START} (?:
          (?P<ipv4> {_OCTET} (?:\.{_OCTET}){{3}} )
        | (?P<card> [0-9]{{13,19}} | [0-9]{{4}} (?:[\ -][0-9]{{4}}){{3}}
                  | [0-9]{{4}} [\ -] [0-9]{{6}} [\ -] [0-9]{{5}} )
        | (?P<ssn> [0-9]{{3}} - [0-9]{{2}} - [0-9]{{4}} )
        | (?:\+?1[\ .-]?)?
          (?P<phone> (?: \([0-9]{{3}}\)\ ? | [0-9]{{3}}[\ .-] ) [0-9]{{3}}[\ .-][0-9]{{4}} )
        | \+ (?: [17] | [0-9]{{2,3}}(?=[\ .-]) | [0-9]{{2}} ) [\ .-]?
          (?P<phone> \(? [0-9] (?: \)? [\ .-]? [0-9] ){{6,11}} )
      ) {_NUMBER_END}
    """,
    regex.VERBOSE,
)
# Scripts in which words can adjoin an address or number without whitespace.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Hangul}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_NAME = r"\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?"
_TITLE = "|".join(TITLES)
_KNOWN_GIVEN_NAME = "|".join(name.capitalize() for name in GIVEN_NAME_TO_KIND)
_FAMILY_NAME = (
    rf"(?:\p{{Lu}}\.\ )? (?:[OD]')? (?P<family>{_NAME}) (?:-(?P<family>{_NAME}))? \b"
)
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTIONS)})"
_TITLED_NAME_PATTERN = regex.compile(
    rf"\b(?=\p{{Lu}}) (?: (?P<title>{_TITLE}) \.?\ ){{1,3}} (?: (?P<given>{_NAME})\ )? {_FAMILY_NAME}",
    regex.VERBOSE,
)
_INTRODUCED_NAME_PATTERN = regex.compile(rf"\b{_INTRODUCTION} (?!(?:{_TITLE})\b)")
_AFTER_GIVEN_NAME_PATTERN = regex.compile(rf"[\ -] {_FAMILY_NAME}", regex.VERBOSE)
_CAPITALISED_WORD_PATTERN = regex.compile(r"\b\p{Lu}\p{L}+\b")

# RE2 prefilters. Each matches every text that contains a mention of its category.
STRUCTURED_PII_PREFILTER = r"[0-9@]|AKIA|gh[pousr]_|xox[abp]-|sk[-_]|:[A-Fa-f]"
NAME_PREFILTER = rf"(?:{_TITLE}|{_KNOWN_GIVEN_NAME}|{_INTRODUCTION})\.?[ -]\p{{Lu}}"
# A broader name prefilter that works with any list of given names, regardless of size.
ANY_NAME_PREFILTER = rf"{NAME_PREFILTER}|\p{{Lu}}\pL+[ -]\p{{Lu}}"


class Mention(NamedTuple):
    """An entity mention at character offsets `[start, end)`. `value` is its canonical form."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(
    text: str,
    include_names: bool = True,
    given_names: Mapping[str, str] = GIVEN_NAME_TO_KIND,
) -> list[Mention]:
    """Return non-overlapping mentions in text order. `given_names` maps known names to their kind."""
    mentions = []
    candidates = [
        *_find_structured_mentions(text),
        *(_find_name_mentions(text, given_names) if include_names else ()),
    ]
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    weighted = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_structured_mentions(text: str) -> list[Mention]:
    """Find addresses, numbers and secrets, treating unspaced-script characters as line breaks.

    These characters are included in an email address only if no address matches without them.
    """
    masked_text, num_masked = (
        (text, 0) if text.isascii() else _UNSPACED_SCRIPT_PATTERN.subn("\n", text)
    )
    mentions = list(_match_structured_pii(masked_text))
    if num_masked and "@" in text:
        matched_at_signs = {
            text.index("@", mention.start)
            for mention in mentions
            if mention.kind == "email"
        }
        emails = (
            mention
            for mention in _match_structured_pii(text)
            if mention.kind == "email"
        )
        mentions += [
            mention
            for mention in emails
            if text.index("@", mention.start) not in matched_at_signs
        ]
    return mentions


def _match_structured_pii(text: str) -> Iterator[Mention]:
    for match in _STRUCTURED_PII_PATTERN.finditer(text):
        kind, raw_value = next(group for group in match.groupdict().items() if group[1])
        if value := _canonicalize(kind, raw_value):
            yield Mention(*match.span(kind), kind, value)


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched value, or None if it fails validation."""
    alphanumeric = "".join(filter(str.isalnum, raw_value))
    match kind:
        case "card":
            return (
                alphanumeric
                if len(alphanumeric) == 16 or luhn_remainder(alphanumeric) == 0
                else None
            )
        case "iban":
            return alphanumeric if iban_remainder(alphanumeric) == 1 else None
        case "phone" | "ssn":
            return alphanumeric
        case "ipv6":
            try:
                return IPv6Address(raw_value).compressed
            except AddressValueError:
                return None
        case "secret":
            return raw_value
    return raw_value.lower()


def _find_name_mentions(text: str, given_names: Mapping[str, str]) -> Iterator[Mention]:
    """Detect names by title, introductory phrase or known given name, then yield all occurrences.

    Given and family names are separate entities, so a later "Ms. Weber" or "Anna" stays linked to
    "Anna Weber".
    """
    name_to_kind = {}

    def register_names(names: list[str], default_kind: str) -> None:
        for name in map(str.lower, names):
            name_to_kind.setdefault(name, given_names.get(name, default_kind))

    for match in _TITLED_NAME_PATTERN.finditer(text):
        register_names(match.captures("given"), TITLES[match.captures("title")[0]])
        register_names(match.captures("family"), "family_name")
    introduction_ends = {
        match.end() for match in _INTRODUCED_NAME_PATTERN.finditer(text)
    }
    capitalised = list(_CAPITALISED_WORD_PATTERN.finditer(text))
    for word in capitalised:
        if word.start() in introduction_ends:
            register_names([word[0]], "given_name")
        elif word[0].isupper() or word[0].lower() not in given_names:
            continue
        if family_match := _AFTER_GIVEN_NAME_PATTERN.match(text, word.end()):
            register_names([word[0]], "given_name")
            register_names(family_match.captures("family"), "family_name")
    for match in capitalised if name_to_kind else ():
        if kind := name_to_kind.get(name := match[0].lower()):
            value = (
                inflect_family_name(name, feminine=False)
                if kind == "family_name"
                else name
            )
            yield Mention(*match.span(), kind, value)
