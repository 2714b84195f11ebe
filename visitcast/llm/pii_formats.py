"""PII types, with their standard-format regexes, validators and templates for synthetic training data."""

import ipaddress
import re
import string
from collections.abc import Iterator
from random import Random

from visitcast.llm.algorithms.span_tagger import Span

PII_TYPES = ("email", "ip", "card", "phone")

# Standard-format regexes. A failed match would also fail from any other position in the same run of characters, so
# the email and IP patterns consume the run and signal success with a capture group. This keeps them linear-time.
_PATTERNS = {
    "email": re.compile(rb"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(rb"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(rb"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(rb"(\+[0-9][ ().0-9-]+[0-9])"),
}
_DIGITS = string.digits.encode()
_NON_DIGITS = bytes(set(range(256)) - set(_DIGITS))
_OBFUSCATED_AT = re.compile(rb" ?[\[(]at[\])] ?| at | @ ", re.IGNORECASE)
_OBFUSCATED_DOT = re.compile(rb" ?[\[(](?:dot|\.)[\])] ?| dot ", re.IGNORECASE)
_EMAIL = re.compile(rb"[\w.%+\x80-]++@[\w\x80-]++(?:\.[\w\x80-]++)++")

# Templates for synthetic values: # is a digit, ^ a number up to 255, ~ a group of hexadecimal digits and * a word.
PII_TEMPLATES = {
    "email": (
        "*@*.com",
        "*.*@*.org",
        "*##@*.*.net",
        "*_*@*-*.de",
        "* [at] * [dot] com",
        "*(at)*(dot)org",
        "*.*[at]*.net",
    ),
    "ip": (
        "^.^.^.^",
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "~:~:~:~:~:~:~:~",
        "2001:~::~:~",
        "fe80::~:~:~:~",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "00## ### #######",
    ),
}
# Templates for hard negatives: values that look like PII but are not.
HARD_NEGATIVE_TEMPLATES = (
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##:##",
    "####-##-## ##:##",
    "#.#",
    "v#.##.#",
    "#,###,###",
    "$###.##",
    "####",
    "##",
    "#.",
    "######",
    "##%",
    "####-####",
    "ISBN ###-#-##-######-#",
    "~~~~~~~~",
    "~~-~-~-~-~~~",
    "*=~~~~",
    "@*",
    "www.*.com",
    "*.*",
    "* at *",
    "(####)",
    "[##]",
    "# + ## = ##",
    "*: *",
)


def find_standard_spans(symbols: bytes) -> Iterator[Span]:
    """For each PII type, yield the leftmost non-overlapping standard-format matches that pass validation."""
    has_digit = any(digit in symbols for digit in _DIGITS)
    for kind, pattern in _PATTERNS.items():
        if b"@" in symbols if kind == "email" else has_digit:
            valid_matches = (
                match
                for match in pattern.finditer(symbols)
                if match[1] and is_valid(kind, match[0])
            )
            yield from (Span(kind, *match.span()) for match in valid_matches)


def is_valid(kind: str, value: bytes) -> bool:
    """Return whether a value is valid for a PII type, allowing for punctuation and obfuscation. Unknown types pass."""
    digits = value.translate(None, _NON_DIGITS)
    match kind:
        case "email":
            return bool(
                _EMAIL.fullmatch(
                    _OBFUSCATED_DOT.sub(b".", _OBFUSCATED_AT.sub(b"@", value))
                )
            )
        case "ip":
            return _is_ip_address(_OBFUSCATED_DOT.sub(b".", value))
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15 and not value.strip(b"0123456789+()./- ")
    return True


def generate_synthetic_value(template: str, rng: Random) -> str:
    """Generate a random value from a template."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: str(rng.randrange(256)),
        "~": lambda: f"{rng.randrange(1 << 16):x}",
        "*": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _is_ip_address(value: bytes) -> bool:
    if b":" not in value:
        octets = [octet.lstrip(b"0") or octet[:1] for octet in value.split(b".")]
        return len(octets) == 4 and all(
            octet.isdigit() and len(octet) <= 3 and int(octet) <= 255
            for octet in octets
        )
    try:
        return ipaddress.IPv6Address(value.decode("latin-1")) and value.count(b":") > 2
    except ValueError:
        return False


def _passes_luhn(digits: bytes) -> bool:
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0
