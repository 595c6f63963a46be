"""Generate format-preserving surrogate values deterministically from a secret key."""

import hmac
import random
import string
from ipaddress import IPv6Address

from tastemap.llm.entities import iban_remainder, luhn_remainder
from tastemap.llm.names import (
    NAME_KINDS,
    inflect_family_name,
    substitute_letters,
    detect_script,
)

# Number of attempts that sample from the common-name lists before falling back to synthetic names.
_NAME_LIST_ATTEMPTS = 3
# Number of attempts after which the values of the current length are assumed to be exhausted.
_ATTEMPTS_PER_LENGTH = 32
_OCTETS_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


def propose_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Return a canonical-form candidate surrogate with the same kind, gender, script and format."""
    rng = _keyed_rng(secret, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            # Seed the host by domain only, so addresses that share a domain still share one.
            host = _randomize_characters(host, _keyed_rng(secret, "host", domain))
            return f"{_randomize_characters(local_part + '0' * extra_length, rng)}@{host}.{tld}"
        case "ipv4":
            digit_counts = [
                rng.randint(1, 3) if extra_length else len(octet)
                for octet in value.split(".")
            ]
            return ".".join(
                str(rng.choice(_OCTETS_BY_DIGITS[count])) for count in digit_counts
            )
        case "ipv6":
            return IPv6Address(_randomize_hex(value, rng)).compressed
        case "card":
            body = value[0] + _randomize_characters(value[1:-1], rng)
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            country = value[:2]
            account = _randomize_characters(value[4:], rng)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "phone":
            # Area codes and exchange codes cannot start with 0 or 1.
            parts = (value[1:3], value[4:] + "0" * extra_length)
            return "".join(
                f"{rng.randint(2, 9)}{_randomize_characters(part, rng)}"
                for part in parts
            )
        case "ssn":
            # A valid SSN has no all-zero group, and area number 666 is never issued.
            return f"{rng.randint(1, 665):03}{rng.randint(1, 99):02}{rng.randint(1, 9999):04}"
        case "secret" if set(value) <= set(string.hexdigits.lower()):
            return _randomize_hex(value, rng)
        case _ if kind in NAME_KINDS:
            return _name(kind, value, attempt, rng)
    return _randomize_characters(value + "0" * extra_length, rng)


def render(kind: str, written: str, surrogate: str) -> str:
    """Format a surrogate to match the case and punctuation of the original mention, `written`."""
    if kind in ("phone", "card", "ssn", "iban"):
        surrogate_chars = iter(surrogate)
        formatted = [
            next(surrogate_chars) if char.isalnum() else char for char in written
        ]
        return "".join([*formatted, *surrogate_chars])
    if (
        kind == "family_name"
        and inflect_family_name(written.lower(), feminine=False) != written.lower()
    ):
        surrogate = inflect_family_name(surrogate, feminine=True)
    if kind == "secret":
        return surrogate
    if written.isupper():
        return surrogate.upper()
    if kind == "email":
        pairs = zip(written.ljust(len(surrogate)), surrogate)
        return "".join(new.upper() if old.isupper() else new for old, new in pairs)
    return surrogate.capitalize() if written[0].isupper() else surrogate


def _keyed_rng(secret: bytes, *parts: str | int) -> random.Random:
    return random.Random(hmac.digest(secret, ascii(parts).encode(), "sha256"))


def _randomize_characters(text: str, rng: random.Random) -> str:
    """Randomize digits and letters, preserving script, case and vowel/consonant class."""

    def randomize_char(char: str) -> str:
        if char.isdecimal():
            return chr(ord(char) - int(char) + rng.randrange(10))
        if not char.isalpha():
            return char
        letter = rng.choice(substitute_letters(char.lower()[0]))
        return letter.upper() if char.isupper() else letter

    return "".join(map(randomize_char, text))


def _randomize_hex(text: str, rng: random.Random) -> str:
    return "".join(
        f"{rng.randrange(16):x}" if char.isalnum() else char for char in text
    )


def _name(kind: str, value: str, attempt: int, rng: random.Random) -> str:
    script = detect_script(value[0])
    if attempt < _NAME_LIST_ATTEMPTS and script.names[kind]:
        return rng.choice(script.names[kind])
    num_syllables = 2 + attempt // _ATTEMPTS_PER_LENGTH
    letter_pools = [script.consonants, script.vowels] * num_syllables + [
        script.consonants
    ]
    return "".join(map(rng.choice, letter_pools)) + script.endings[kind]
