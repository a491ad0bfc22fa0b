"""PII formats: how each is detected, validated, and permuted into another valid value."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from walletlens.llm.feistel import Feistel

_MONTHS = "January February March April May June July August September October November December".split()
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_NUM_DAYS = (_LAST_DAY - _FIRST_DAY).days + 1

# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid area, group and serial numbers of a US social security number.
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# A match must not start or end inside a word or a longer number.
_OPEN = r"(?<![A-Za-z0-9_])(?<!\d[./-])"
_CLOSE = r"(?![A-Za-z0-9_]|[./-]\d)"
_EMAIL_LOCAL_CHAR = "[A-Za-zÀ-ɏ0-9_.%+-]"
_DOMAIN_PATTERN = r"(?P<domain>(?:[A-Za-zÀ-ɏ0-9-]{1,63}\.){1,8})(?P<top>[A-Za-z]{2,24})"
_MONTH_NAME_PATTERN = "|".join([*_MONTHS, *(name[:3] for name in _MONTHS)])


class PiiFormat(NamedTuple):
    """A PII type, its regex, and a function that returns a match's pseudonym, or None if the match is invalid."""

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, Feistel], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_template(
    template: str, replacements: Iterable[str], pattern: str = "[0-9]"
) -> str:
    """Substitute the next replacement for each match of ``pattern`` in the template, preserving separators."""
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), template)


def _permute_digits(number: str, cipher: Feistel, tweak: str) -> str:
    return "".join(cipher.permute_symbols(number, [digits] * len(number), tweak))


def _permute_characters(text: str, cipher: Feistel, tweak: str) -> str:
    """Map ASCII letters to letters of the same case and digits to digits, leaving other characters unchanged."""
    chars = re.findall("[A-Za-z0-9]", text)
    alphabets = [digits if char in digits else ascii_lowercase for char in chars]
    permuted = cipher.permute_symbols(
        [char.lower() for char in chars], alphabets, tweak
    )
    return _fill_template(
        text,
        (new.upper() if old.isupper() else new for old, new in zip(chars, permuted)),
        "[A-Za-z0-9]",
    )


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two IBAN check digits for a country code and account number."""
    number = "".join(
        str((digits + ascii_uppercase).index(char)) for char in account + country
    )
    return f"{98 - int(number + '00') % 97:02}"


def _pseudonymize_email(match: re.Match, cipher: Feistel) -> str:
    """Pseudonymize an email address, preserving the TLD. The same domain always maps to the same pseudonym."""
    domain = _permute_characters(match["domain"], cipher, "domain")
    plain_domain = domain if cipher.backwards else match["domain"]
    return f"{_permute_characters(match['user'], cipher, f'user at {plain_domain.lower()}')}@{domain}{match['top']}"


def _pseudonymize_card(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""
    number = _extract_digits(match[0])
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(number[1:-1], cipher, f"card {number[0]}")
    return _fill_template(match[0], payload + luhn_check_digit(payload))


def _pseudonymize_iban(match: re.Match, cipher: Feistel) -> str | None:
    iban = match[0].replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        not 11 <= len(account) <= 30
        or iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    return _fill_template(
        match[0], country + iban_check_digits(country, account) + account, "[A-Z0-9]"
    )


def _pseudonymize_phone(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize a phone number, preserving the first digit of the country code.

    A North American number maps to the same digits with or without its leading 1.
    """
    number = _extract_digits(match[0])
    prefix_len = 0 if len(number) == 10 and not match[0].startswith("+") else 1
    zone = number[:prefix_len] or "1"
    if (
        zone == "0"
        or not 8 <= len(number) <= 15
        or (zone == "1" and len(number) - prefix_len != 10)
    ):
        return None
    return _fill_template(
        match[0],
        number[:prefix_len]
        + _permute_digits(number[prefix_len:], cipher, f"phone {zone}"),
    )


def _pseudonymize_ssn(match: re.Match, cipher: Feistel) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if any(part not in allowed for part, allowed in zip(parts, _SSN_PART_RANGES)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_symbols(parts, _SSN_PART_RANGES, "ssn")
    )


def _pseudonymize_ip_address(match: re.Match, cipher: Feistel) -> str | None:
    octets = match[0].split(".")
    values = [int(octet) for octet in octets]
    ranges = [_OCTET_RANGES[len(octet)] for octet in octets]
    if any(value not in allowed for value, allowed in zip(values, ranges)):
        return None
    return ".".join(map(str, cipher.permute_symbols(values, ranges, "ip")))


def _pseudonymize_date(
    match: re.Match, cipher: Feistel, least_day: int = 1
) -> str | None:
    """Pseudonymize a date consistently across formats, except those with a minimum day of month (``least_day``)."""
    groups = match.groupdict()
    has_month_name = groups["month"].isalpha()
    month = (
        [name[:3] for name in _MONTHS].index(groups["month"][:3]) + 1
        if has_month_name
        else int(groups["month"])
    )
    try:
        dt = date(int(groups["year"]), month, int(groups["day"]))
    except ValueError:
        return None
    if not _FIRST_DAY <= dt <= _LAST_DAY or dt.day < least_day:
        return None

    def permute_date(value: date) -> date:
        return _FIRST_DAY + timedelta(
            cipher.permute((value - _FIRST_DAY).days, _NUM_DAYS, "date")
        )

    dt = permute_date(dt)
    while dt.day < least_day:
        dt = permute_date(dt)
    width = (
        1 + groups["day"].startswith("0")
        if has_month_name
        else min(len(groups["day"]), len(groups["month"]))
    )
    name = _MONTHS[dt.month - 1][: None if groups["month"] in _MONTHS else 3]
    parts = {
        "year": str(dt.year),
        "month": name if has_month_name else f"{dt.month:0{width}}",
        "day": f"{dt.day:0{width}}",
    }
    return _fill_template(
        match[0],
        (parts[field] for field in sorted(parts, key=match.start)),
        "[A-Za-z0-9]+",
    )


def _pseudonymize_day_first_date(match: re.Match, cipher: Feistel) -> str | None:
    """Pseudonymize a DD/MM/YYYY date. The day must be, and stay, above 12 to distinguish it from MM/DD/YYYY."""
    return _pseudonymize_date(match, cipher, least_day=13)


def _compile_format(
    kind: str,
    pattern: str,
    pseudonym_fn: Callable[..., str | None],
    end_boundary: str = _CLOSE,
) -> PiiFormat:
    return PiiFormat(
        kind, re.compile(f"{_OPEN}(?:{pattern}){end_boundary}", re.ASCII), pseudonym_fn
    )


# When valid matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            rf"(?<!{_EMAIL_LOCAL_CHAR})(?P<user>{_EMAIL_LOCAL_CHAR}{{1,256}})@{_DOMAIN_PATTERN}"
        ),
        _pseudonymize_email,
    ),
    _compile_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    _compile_format(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    _compile_format(
        "phone", r"\+\d(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d", _pseudonymize_phone
    ),
    _compile_format(
        "card",
        r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}",
        _pseudonymize_card,
    ),
    _compile_format("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _compile_format(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        _pseudonymize_ip_address,
        r"(?!\w|\.\d)",
    ),
    _compile_format(
        "date",
        r"(?P<year>\d{4})([-/])(?P<month>\d\d)\2(?P<day>\d\d)",
        _pseudonymize_date,
        rf"(?:(?=T\d\d)|{_CLOSE})",
    ),
    _compile_format(
        "date", r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})", _pseudonymize_date
    ),
    _compile_format(
        "date", r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})", _pseudonymize_date
    ),
    _compile_format(
        "date",
        r"(?P<day>\d\d)/(?P<month>\d\d?)/(?P<year>\d{4})",
        _pseudonymize_day_first_date,
    ),
    _compile_format(
        "date",
        rf"(?P<day>\d\d?) (?P<month>{_MONTH_NAME_PATTERN}) (?P<year>\d{{4}})",
        _pseudonymize_date,
    ),
    _compile_format(
        "date",
        rf"(?P<month>{_MONTH_NAME_PATTERN}) (?P<day>\d\d?),? (?P<year>\d{{4}})",
        _pseudonymize_date,
    ),
)
