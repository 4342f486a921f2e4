"""Format-preserving pseudonymization of personally identifiable information (PII).

A secret key defines a permutation over the valid values of each PII type. Equal values map to the
same pseudonym in every document regardless of punctuation, and distinct values never collide.
No lookup table or shuffle is required, and anyone with the key can reverse the mapping.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from string import ascii_lowercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from marketscreen.llm.batches import map_chunks
from marketscreen.llm.feistel import FeistelCipher

DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Allowed values for each numeric field of a format.
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
NANP_CODES = range(200, 1000)
UNASSIGNED_CODES = range(200)

_REWRITE_SCHEMA = (
    "struct<text string, spans array<struct<kind string, start int, end int>>>"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``PII_FORMATS`` matches in ``text`` and record their spans in ``pii_spans``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Text length is
    preserved. Matches that fail validation, such as 30 February, are left unchanged.

    Null and empty texts are returned unchanged with no spans, and long texts are not truncated.
    All rows, including duplicates, are returned with their other columns; an existing
    ``pii_spans`` column is overwritten. Empty input returns no rows.
    """
    return _rewrite_documents(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Restore the values that ``pseudonymize`` replaced using the same key."""
    return _rewrite_documents(docs, FeistelCipher(key, step=-1))


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, new_digits: Iterable[str]) -> str:
    """Replace the digits of ``value`` in order, preserving all other characters."""
    digit_iter = iter(new_digits)
    return re.sub(r"\d", lambda _: next(digit_iter), value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a card number, keeping the industry digit and recomputing the check digit."""
    industry, *account, check_digit = _extract_digits(value)
    if _luhn_check_digit(industry + "".join(account)) != check_digit:
        raise ValueError("wrong check digit")
    account = cipher.permute_fields(
        account, [digits] * len(account), f"card {industry}"
    )
    payload = industry + "".join(account)
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(number + '00') % 97:02}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an IBAN, keeping the country and letters and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        raise ValueError("wrong check digits")
    old_digits = _extract_digits(account)
    account = _replace_digits(
        account, cipher.permute_fields(old_digits, [digits] * len(old_digits), country)
    )
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str:
    fields = [int(field) for field in value.split("-")]
    return "{:03}-{:02}-{:04}".format(*cipher.permute_fields(fields, SSN_FIELDS, "ssn"))


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a phone number.

    North American Numbering Plan (NANP) numbers stay within the plan; others keep their first two
    digits. Area and exchange codes outside the plan are accepted only after "+1", and map to
    codes that are also outside it.
    """
    old_digits = _extract_digits(value)
    if re.match(r"\+[2-9]", value):
        new_digits = cipher.permute_fields(
            old_digits[2:], [digits] * (len(old_digits) - 2), f"phone {old_digits[:2]}"
        )
        return _replace_digits(value, [*old_digits[:2], *new_digits])
    fields = [int(old_digits[-10:-7]), int(old_digits[-7:-4]), int(old_digits[-4:])]
    codes = [
        UNASSIGNED_CODES if value[0] == "+" and n < 200 else NANP_CODES
        for n in fields[:2]
    ]
    area, exchange, line = cipher.permute_fields(
        fields, [*codes, range(10_000)], "phone"
    )
    return _replace_digits(value, f"{old_digits[:-10]}{area:03}{exchange:03}{line:04}")


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str:
    octets = value.split(".")
    octet_ranges = [OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    return ".".join(
        map(str, cipher.permute_fields(list(map(int, octets)), octet_ranges, "ipv4"))
    )


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a date in year-month-day, day.month.year or month/day/year format."""
    layout = "Ymd" if value[:4].isdigit() else "dmY" if "." in value else "mdY"
    parts = dict(zip(layout, map(int, re.findall(r"\d+", value)), strict=True))
    old_date = date(parts["Y"], parts["m"], parts["d"])
    (new_ordinal,) = cipher.permute_fields([old_date.toordinal()], [DAYS], "date")
    return _replace_digits(
        value, date.fromordinal(new_ordinal).strftime("%" + "%".join(layout))
    )


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize only the local part, preserving character classes, case and punctuation."""
    local_part, domain = value.split("@")
    old_chars = local_part.lower()
    alphabets = [
        digits if c.isdigit() else ascii_lowercase if c.isalpha() else c
        for c in old_chars
    ]
    new_chars = cipher.permute_fields(old_chars, alphabets, f"email {domain.lower()}")
    return (
        "".join(
            c.upper() if original.isupper() else c
            for c, original in zip(new_chars, local_part)
        )
        + "@"
        + domain
    )


class PiiFormat(NamedTuple):
    """A PII regex and its ``replace`` function, which returns a pseudonym or raises ``ValueError``."""

    pattern: str
    replace: Callable[[str, FeistelCipher], str]


PII_FORMATS = {
    "email": PiiFormat(
        r"[A-Za-z\d][\w.%+-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,63}",
        _pseudonymize_email,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "ipv4": PiiFormat(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": PiiFormat(
        r"\d{4}[-/]\d\d[-/]\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymize_date
    ),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        r"|\+[2-9](?:[ .-]?\d){7,14}",
        _pseudonymize_phone,
    ),
}
# Matches must not be adjacent to letters or digits, except that a time may follow a date.
_PII_PATTERN = re.compile(
    r"(?<![A-Za-z\d])(?:"
    + "|".join(f"(?P<{kind}>{spec.pattern})" for kind, spec in PII_FORMATS.items())
    + r")(?:(?![A-Za-z\d])|(?=T\d\d:))",
    re.ASCII,
)


def _rewrite_documents(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    result = map_chunks("text", partial(_rewrite_batch, cipher=cipher), _REWRITE_SCHEMA)
    return docs.withColumns(
        {"text": coalesce(result["text"], "text"), "pii_spans": result["spans"]}
    )


def _rewrite_batch(texts: pa.Array, cipher: FeistelCipher) -> list[tuple]:
    """Rewrite a batch of texts. Those that cannot contain PII are not decoded and return null."""
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return [
        (
            _rewrite_text(texts[row_idx].as_py().decode(), cipher)
            if is_candidate
            else (None, [])
        )
        for row_idx, is_candidate in enumerate(candidate_mask)
    ]


def _rewrite_text(text: str, cipher: FeistelCipher) -> tuple[str, list[tuple]]:
    spans = []

    def replace_match(match: re.Match) -> str:
        try:
            pseudonym = PII_FORMATS[match.lastgroup].replace(match[0], cipher)
        except ValueError:
            return match[0]
        spans.append((match.lastgroup, *match.span()))
        return pseudonym

    return _PII_PATTERN.sub(replace_match, text), spans
