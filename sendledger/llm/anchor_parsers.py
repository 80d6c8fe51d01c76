"""Parsers that expand an anchor, such as ``@`` or the keyword "IBAN", into a validated span.

Each parser takes the text, the anchor's bounds and ``min_start``, the lowest offset at which a
match may start. The text is lowercase ASCII, with a placeholder for each non-ASCII character.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

NON_ASCII = "\x1a"
_LOCAL_PART = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_HEX_GROUPS = frozenset(string.hexdigits + ":")
_MAX_STREET_LENGTH = 80

_DIGITS = re.compile(r"[0-9]+")
_DOMAIN = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+")
_IPV4 = re.compile(r"[0-9]++(?:\.[0-9]+){3}")
_IPV6 = re.compile(r"[0-9a-f:]{2,39}(?<=[0-9a-f])(?![0-9a-z])")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HOUSE_AND_STREET = re.compile(
    rf"(?<![\w.,-])[0-9]{{1,5}}[a-z]? (?:[a-z0-9'.{NON_ASCII}-]+ ){{1,3}}\Z"
)
_KEYWORD_SEPARATOR = re.compile(
    r"""["']?(?: (?:number|no\.?|is))? {0,2}[:=#]? {0,2}["']?"""
)
_ASSIGNMENT = re.compile(r"""["']? {0,2}[:=] {0,2}["']?""")
_NO_SEPARATOR = re.compile("")


class Match(NamedTuple):
    """The span consumed by a parser and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], Match | None]


def email(text: str, start: int, end: int, min_start: int) -> Match | None:
    """Parse an email address (local part and dotted domain), anchored at ``@``."""
    local_start = _scan_left(text, start, min_start, _LOCAL_PART)
    domain = _DOMAIN.match(text, end)
    return Match(local_start, domain.end()) if domain and local_start < start else None


def spelt_email(text: str, start: int, end: int, min_start: int) -> Match | None:
    """Parse an email address obfuscated to evade scrapers, anchored at ``[at]``."""
    local_end = start - text.endswith(" ", 0, start)
    local_start = _scan_left(text, local_end, min_start, _LOCAL_PART)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        Match(local_start, domain.end()) if domain and local_start < local_end else None
    )


def ipv4(text: str, start: int, end: int, min_start: int) -> Match:
    """Parse an IPv4 address (four dotted octets of at most 255), anchored at a digit."""
    if not (match := _IPV4.match(text, start)):
        return Match(start, _DIGITS.match(text, start).end(), valid=False)
    parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
    return Match(
        start, match.end(), all(len(part) <= 3 and int(part) <= 255 for part in parts)
    )


def ipv6(text: str, start: int, end: int, min_start: int) -> Match | None:
    """Parse an IPv6 address with at least three hexadecimal groups, anchored at a colon."""
    ip_start = _scan_left(text, start, max(min_start, start - 5), _HEX_GROUPS)
    if text[ip_start - 1 : ip_start].isalnum() or not (
        match := _IPV6.match(text, ip_start)
    ):
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return Match(ip_start, match.end(), valid=False)
    return Match(ip_start, match.end(), sum(map(bool, match[0].split(":"))) >= 3)


def card(text: str, start: int, end: int, min_start: int) -> Match | None:
    """Parse and Luhn-check a card number of 14-19 optionally grouped digits, anchored at a digit."""
    if not (match := _CARD.match(text, start)):
        return None
    digits = _extract_digits(match[0])
    return Match(start, match.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, start: int, end: int, min_start: int) -> Match | None:
    """Parse an international phone number of 10-15 digits, anchored at ``+``."""
    match = _PHONE.match(text, start)
    return match and Match(
        start, match.end(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def street_address(text: str, start: int, end: int, min_start: int) -> Match | None:
    """Parse a house number and street name of up to three words before an anchor like "avenue"."""
    match = _HOUSE_AND_STREET.search(
        text, max(min_start, start - _MAX_STREET_LENGTH), start
    )
    return (
        Match(match.start(), end)
        if match and not text[end : end + 1].isalnum()
        else None
    )


def _make_value_parser(
    sep_re: re.Pattern, pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    value_re = re.compile(pattern)

    def parse(text: str, start: int, end: int, min_start: int) -> Match | None:
        if text[start].isalpha() and text[start - 1 : start].isalpha():
            return None
        match = (sep_match := sep_re.match(text, end)) and value_re.match(
            text, sep_match.end()
        )
        return match and Match(*match.span(), is_valid(match[0]))

    return parse


def _scan_left(
    text: str, start: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while start > min_start and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _passes_mod_97(number: str) -> bool:
    number = number.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in number[4:] + number[:4])
    return len(number) >= 15 and int(digits) % 97 == 1


_iban_candidate = _make_value_parser(
    _KEYWORD_SEPARATOR, r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}\b"
)


def iban(text: str, start: int, end: int, min_start: int) -> Match | None:
    """Parse an IBAN after its keyword, using the mod-97 checksum to exclude trailing words."""
    if not (candidate := _iban_candidate(text, start, end, min_start)):
        return None
    number = text[candidate.start : candidate.end]
    while number and not _passes_mod_97(number):
        number = number.rpartition(" ")[0]
    return Match(candidate.start, candidate.start + len(number)) if number else None


local_phone = _make_value_parser(
    _KEYWORD_SEPARATOR,
    r"\(?[0-9][ ().0-9-]{5,22}[0-9]",
    lambda text: 7 <= len(_extract_digits(text)) <= 15,
)
account_number = _make_value_parser(_KEYWORD_SEPARATOR, r"[0-9](?:[ -]?[0-9]){5,19}\b")
social_security_number = _make_value_parser(
    _KEYWORD_SEPARATOR,
    r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}\b",
)
assigned_secret = _make_value_parser(
    _ASSIGNMENT,
    r"[\w+/!@#$%^&*=~-]{8,}(?:\.[\w-]{8,})*",
    lambda text: not text.isalpha(),
)
url_login = _make_value_parser(_NO_SEPARATOR, r"[\w.%+-]+:[^\s/@]+(?=@)")
