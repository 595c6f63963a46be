"""Reference data and helpers for personal names and alphabets, by writing script."""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """A script's alphabet, with common names and a synthetic-name suffix for each name kind."""

    vowels: str
    consonants: str
    names: dict[str, list[str]]
    endings: dict[str, str]


def _by_kind(female: str, male: str, given: str, family: str) -> dict[str, str]:
    return {
        "female_name": female,
        "male_name": male,
        "given_name": given,
        "family_name": family,
    }


def _build_script(
    vowels: str, consonants: str, endings: dict[str, str], **names: str
) -> Script:
    names_by_kind = {kind: text.split() for kind, text in _by_kind(**names).items()}
    return Script(vowels, consonants, names_by_kind, endings)


# Common female, male, unisex and family names for each script.
LATIN = _build_script(
    "aeiou",
    "bcdfghjklmnprstvz",
    _by_kind(female="a", male="o", given="is", family="er"),
    female="alice anna barbara camille carmen charlotte claire elizabeth emily emma isabel jane "
    "jennifer jessica julia laura linda lucia maria marie mary monika olivia patricia sarah "
    "sofia sophie susan",
    male="andreas antonio carlos charles daniel david hans jacques james javier john jose joseph "
    "juan klaus louis manuel michael miguel pablo paul peter pierre richard robert stefan thomas "
    "william",
    given="alex dominique jamie morgan robin sasha",
    family="becker brown dubois fischer garcia johnson lopez miller moreau sanchez schmidt smith "
    "taylor weber wilson",
)
CYRILLIC = _build_script(
    "аеиоу",
    "бвгдзклмнпрст",
    _by_kind(female="ина", male="имир", given="я", family="ов"),
    female="анна екатерина елена ирина мария наталья ольга светлана татьяна",
    male="александр алексей андрей владимир дмитрий иван михаил николай сергей",
    given="валя женя саша",
    family="волков иванов козлов кузнецов морозов петров смирнов соколов",
)
GREEK = _build_script(
    "αειου",
    "βγδκλμνπρτ",
    _by_kind(female="ία", male="ος", given="η", family="ίδης"),
    female="αικατερίνη βασιλική ελένη μαρία σοφία",
    male="γιώργος δημήτρης ιωάννης κώστας νίκος",
    given="",
    family="βασιλειάδης γεωργιάδης νικολαΐδης παπαδάκης",
)

NAME_KINDS = tuple(LATIN.names)
GIVEN_NAME_TO_KIND = {
    name: kind
    for script in (LATIN, CYRILLIC, GREEK)
    for kind, names in script.names.items()
    if kind != "family_name"
    for name in names
}
# Honorifics, mapped to the kind of given name that follows them.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Mme Madame Sra Señora Госпожа Κυρία".split(), "female_name"
    ),
    **dict.fromkeys(
        "Mr Herr Herrn Monsieur Sr Señor Господин Κύριος".split(), "male_name"
    ),
    **dict.fromkeys("Dr Prof Mx".split(), "given_name"),
}
# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "mein Name ist",
    "je m'appelle",
    "je m’appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)
# Masculine family name suffixes, mapped to their feminine forms.
FEMININE_ENDINGS = {"ов": "ова", "ев": "ева", "ин": "ина", "ης": "η", "ος": "ου"}


def extend_given_names(extra_names: Mapping[str, str]) -> dict[str, str]:
    """Return the mapping of given names to kinds, extended with `extra_names`.

    `extra_names` maps names to "female" or "male". Any other value is treated as unisex.
    """
    kind_by_gender = {"female": "female_name", "male": "male_name"}
    extra_kinds = {
        name.lower(): kind_by_gender.get(gender, "given_name")
        for name, gender in extra_names.items()
    }
    return GIVEN_NAME_TO_KIND | extra_kinds


def detect_script(letter: str) -> Script:
    """Return the script of a letter, defaulting to Latin if it is not Greek or Cyrillic."""
    if "Ͱ" <= letter <= "Ͽ":
        return GREEK
    return CYRILLIC if "Ѐ" <= letter <= "ԯ" else LATIN


def substitute_letters(letter: str) -> str:
    """Return the same-script replacement candidates for a lowercase or caseless letter.

    For Latin, Cyrillic and Greek, these are the vowels or the consonants. For other scripts, they
    are the script's letters with the same Unicode category in the same range of 128 code points.
    """

    def get_script_and_category(character: str) -> tuple[str, str]:
        return unicodedata.name(character, "").partition(" ")[0], unicodedata.category(
            character
        )

    properties = get_script_and_category(letter)
    if script := {"LATIN": LATIN, "CYRILLIC": CYRILLIC, "GREEK": GREEK}.get(
        properties[0]
    ):
        unaccented = unicodedata.normalize("NFD", letter)[0]
        return script.vowels if unaccented in script.vowels else script.consonants
    start = ord(letter) // 128 * 128
    return "".join(
        char
        for char in map(chr, range(start, start + 128))
        if get_script_and_category(char) == properties
    )


def inflect_family_name(name: str, feminine: bool) -> str:
    """Return the feminine or masculine form of a lowercase family name."""
    for suffixes in FEMININE_ENDINGS.items():
        old_suffix, new_suffix = suffixes if feminine else reversed(suffixes)
        if name.endswith(old_suffix):
            return name.removesuffix(old_suffix) + new_suffix
    return name
