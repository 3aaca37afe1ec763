"""PII formats: how to detect and validate each kind, and which digits may be permuted.

A format encodes a value as mixed-radix digits, and decodes permuted digits into a value of the same
kind and layout. Regex groups are bounded or possessive, so no input can overflow the matcher's stack.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    forall,
    format_string,
    instr,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    try_make_timestamp_ntz,
    when,
    zip_with,
)

from rimeway.llm.privacy.feistel import let

# Number boundaries: a match must not be part of a word, a longer number, a version or a decimal.
_BEFORE = r"(?<![\w+])(?<!\d[.\-/])"
_AFTER = r"(?!\w)(?![.\-/]\d)"
# Numbers with no internal dashes or slashes may also be range endpoints or slash-delimited fields.
_FIELD_START = r"(?<![\w+])(?<!\d\.)"
_FIELD_END = r"(?!\w)(?!\.\d)"

_DIGITS = (string.digits,)
_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_PRESERVING_ALPHABETS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    *(letters[6:] for letters in _ALPHANUMERIC[1:]),
)


def _interleave(gaps: Column, parts: Column) -> Column:
    """Concatenate alternating strings from both arrays; `gaps` has one more element than `parts`."""
    return array_join(
        zip_with(gaps, parts, lambda gap, part: concat_ws("", gap, part)), ""
    )


def _digit_struct(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("int").alias("digit"), lit(radix).cast("int").alias("radix")
    )


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


@dataclass(frozen=True)
class PiiFormat:
    """A `kind` of PII: `pattern` finds candidates at `CANDIDATE_START_PATTERN`; `is_valid` checks them."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return lit(True)

    def digits(self, value: Column) -> Column:
        """Encode `value` as an array of (`digit`, `radix`) structs."""
        raise NotImplementedError

    def render(self, value: Column, digits: Column) -> Column:
        """Rebuild `value` using the given `digits`."""
        raise NotImplementedError


@dataclass(frozen=True)
class CharacterFormat(PiiFormat):
    """Replaces each character matching `variable` with one from the same entry of `alphabets`."""

    variable: str
    alphabets: Sequence[str] = _ALPHANUMERIC

    def alphabet(self, character: Column, index: Column) -> Column:
        return F.filter(
            lit(list(self.alphabets)), lambda letters: letters.contains(character)
        )[0]

    def digits(self, value: Column) -> Column:
        def encode_character(character: Column, alphabet: Column, _: Column) -> Column:
            return _digit_struct(instr(alphabet, character) - 1, length(alphabet))

        return self._each(value, encode_character)

    def render(self, value: Column, digits: Column) -> Column:
        parts = self._each(
            value, lambda _, alphabet, index: substring(alphabet, digits[index] + 1, 1)
        )
        return _interleave(split(value, self.variable), parts)

    def _each(
        self, value: Column, func: Callable[[Column, Column, Column], Column]
    ) -> Column:
        return transform(
            _extract_matches(value, self.variable),
            lambda character, index: let(
                self.alphabet(character, index),
                lambda alphabet: func(character, alphabet, index),
            ),
        )


@dataclass(frozen=True)
class CardNumberFormat(CharacterFormat):
    """Preserves the first digit, which identifies the network, and recomputes the Luhn check digit."""

    def is_valid(self, value: Column) -> Column:
        return value == self._checked(value)

    def render(self, value: Column, digits: Column) -> Column:
        return let(super().render(value, digits), self._checked)

    @staticmethod
    def _checked(value: Column) -> Column:
        payload = left(value, length(value) - 1)
        doubled_digit_sums = lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
        terms = transform(
            reverse(_extract_matches(payload, r"\d")).cast("array<int>"),
            lambda digit, index: when(
                index % 2 == 0, doubled_digit_sums[digit]
            ).otherwise(digit),
        )
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(payload, pmod(-total, lit(10)).cast("string"))


@dataclass(frozen=True)
class IbanFormat(CharacterFormat):
    """Preserves an IBAN's country code and recomputes its check digits."""

    def is_valid(self, value: Column) -> Column:
        return value == self._checked(value)

    def render(self, value: Column, digits: Column) -> Column:
        return let(super().render(value, digits), self._checked)

    @staticmethod
    def _checked(value: Column) -> Column:
        country = substring(value, 1, 2)
        account = substr(value, lit(5))
        numbers = transform(
            _extract_matches(concat(account, country, lit("00")), r"\w"),
            lambda character: conv(character, 36, 10).cast("int"),
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return concat(country, format_string("%02d", 98 - remainder), account)


@dataclass(frozen=True)
class NorthAmericanPhoneFormat(CharacterFormat):
    """Keeps the leading digit of a dialable area code or exchange in the range 2 to 9."""

    def alphabet(self, character: Column, index: Column) -> Column:
        leading_alphabet = when(character < "2", "01").otherwise("23456789")
        return when(index.isin(0, 3), leading_alphabet).otherwise(string.digits)


@dataclass(frozen=True)
class Ipv4Format(PiiFormat):
    """Preserves the number of digits in each of the four IPv4 octets."""

    def is_valid(self, value: Column) -> Column:
        return forall(split(value, r"\."), lambda octet: octet.cast("int") <= 255)

    def digits(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            radix = element_at(lit([10, 90, 156]), length(octet))
            return _digit_struct(octet.cast("int") - self._least(octet), radix)

        return transform(split(value, r"\."), encode_octet)

    def render(self, value: Column, digits: Column) -> Column:
        octets = zip_with(
            split(value, r"\."), digits, lambda octet, digit: self._least(octet) + digit
        )
        return array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _least(octet: Column) -> Column:
        return element_at(lit([0, 10, 100]), length(octet))


@dataclass(frozen=True)
class SsnFormat(PiiFormat):
    """A US Social Security number: area 001-899 except 666, group 01-99 and serial 0001-9999."""

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(000|666|9)|-00-|-0000$")

    def digits(self, value: Column) -> Column:
        area, group, serial = (
            split(value, "-")[index].cast("int") for index in range(3)
        )
        area = area - (area > 666).cast("int")
        return array(
            _digit_struct(area - 1, 898),
            _digit_struct(serial - 1, 9999),
            _digit_struct(group - 1, 99),
        )

    def render(self, value: Column, digits: Column) -> Column:
        area, serial, group = (digits[index] + 1 for index in range(3))
        return format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


@dataclass(frozen=True)
class DateFormat(PiiFormat):
    """A valid date from 1900 to 2099, parsed with the first of the `layouts` that round-trips it.

    A given date maps to the same pseudonym in every layout.
    """

    layouts: Sequence[str]

    _FIRST = date(1900, 1, 1)
    # The 73,049 days from 1900 to 2099, factored into two radices.
    _RADICES = (17, 4297)

    def is_valid(self, value: Column) -> Column:
        return self._read(value, lambda parsed_date, _: lit(True))

    def digits(self, value: Column) -> Column:
        high_radix, low_radix = self._RADICES
        return let(
            self._read(
                value, lambda parsed_date, _: datediff(parsed_date, lit(self._FIRST))
            ),
            lambda days: array(
                _digit_struct(floor(days / low_radix), high_radix),
                _digit_struct(days % low_radix, low_radix),
            ),
        )

    def render(self, value: Column, digits: Column) -> Column:
        new_date = date_add(lit(self._FIRST), digits[0] * self._RADICES[1] + digits[1])
        return self._read(value, lambda _, layout: date_format(new_date, layout))

    def _read(self, value: Column, func: Callable[[Column, str], Column]) -> Column:
        def try_layout(layout: str) -> Column:
            parsed_date = self._day(value, layout)
            return when(
                date_format(parsed_date, layout) == value, func(parsed_date, layout)
            )

        return coalesce(*map(try_layout, self.layouts))

    @staticmethod
    def _day(value: Column, layout: str) -> Column:
        """Parse three fields as a date in the layout's order. Invalid dates yield null, not an error."""
        fields = _extract_matches(value, r"\w+")
        field_order = sorted("yMd", key=layout.index)
        year, month, day = (fields[field_order.index(letter)] for letter in "yMd")
        month_from_name = array_position(lit(_SHORT_MONTHS), left(month, lit(3)))
        month = coalesce(month.try_cast("int"), month_from_name)
        date_parts = [year.try_cast("int"), month.cast("int"), day.try_cast("int")]
        return try_make_timestamp_ntz(*date_parts, *[lit(0)] * 3).cast("date")


_MONTHS = (
    """January February March April May June July August September October November
    December""".split()
)
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_YEAR = r"(?:19|20)\d\d"
_MONTH = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_DAY = r"[1-9]\d?"
_DATE_PATTERN = (
    rf"{_YEAR}[-/]\d\d[-/]\d\d|\d\d\.\d\d\.{_YEAR}|\d\d?/\d\d?/{_YEAR}"
    rf"|{_DAY} {_MONTH} {_YEAR}|{_MONTH} {_DAY}, {_YEAR}"
)
_SECRET_NAME_PATTERN = "[a-z]{0,24}?(?:password|passwd|secret|token|api[_-]?key)"

# Countries whose IBANs end with a full four-character group, keyed by the group count after the first.
_FULL_GROUP_COUNTRIES = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_GROUP = r"(?: [A-Z\d]{4})"
_IBAN_PATTERNS = [
    *(
        rf"(?:{codes})\d\d{_IBAN_GROUP}{{{n}}}"
        for n, codes in _FULL_GROUP_COUNTRIES.items()
    ),
    rf"[A-Z]{{2}}\d\d{_IBAN_GROUP}{{2,7}}(?: (?=[A-Z]?\d)[A-Z\d]{{1,3}})?",
    r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
]

# A compressed IPv6 address needs a global or local prefix, to avoid matching `a::b` in source code.
_HEX = r"[\dA-Fa-f]"
_HEXTET = f"{_HEX}{{1,4}}"
_IPV6 = (
    rf"{_HEX}{{4}}(?::{_HEXTET}){{7}}|(?:[23]{_HEX}{{3}}:{_HEXTET}|(?i:fe80|f[cd]{_HEX}{{2}}))"
    rf"(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
)

# Every PII value contains one of these triggers, so texts without any can be skipped.
PREFILTER_PATTERN = r"[\d@=:]|AKIA"
# Values never start mid-word and always have a trigger in or just after their first word. Checking
# this first avoids running the full patterns at nearly every position in a text.
CANDIDATE_START_PATTERN = r"(?<![A-Za-z])(?=[^\s\d@=:]{0,64}+ ?[\d@=:]|AKIA)"
# Digit groups after a candidate. If it fails validation, a card number may extend into them.
TRAILING_GROUPS_PATTERN = rf"(?: \d{{4,6}}{_AFTER}(?![^\s@]{{0,64}}+@))*+"


def standard_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return all supported formats. If two match at the same position, the first takes precedence.

    With `day_first`, 01/02/2003 is parsed as 1 February.
    """
    slash_layouts = (
        ["dd/MM/yyyy", "d/M/yyyy"] if day_first else ["MM/dd/yyyy", "M/d/yyyy"]
    )
    month_name_layouts = ["d MMMM yyyy", "MMMM d, yyyy", "d MMM yyyy", "MMM d, yyyy"]
    layouts = [
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "dd.MM.yyyy",
        *slash_layouts,
        *month_name_layouts,
    ]
    octet_pattern = r"(?:0|[1-9]\d{0,2})"
    card_pattern = (
        rf"{_FIELD_START}[2-6]\d{{12,18}}{_FIELD_END}"
        rf"|{_BEFORE}[2-6]\d{{3}}(?:(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_AFTER}"
    )
    return [
        CharacterFormat(
            "email",
            r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]{1,64}+@[\p{L}\d.-]{1,250}\.[A-Za-z]{2,24}(?!\w)",
            r"[A-Za-z\d](?![A-Za-z]*$)",
        ),
        CharacterFormat(
            "secret",
            rf"""(?i:{_SECRET_NAME_PATTERN})["']? ?[=:] ?["']?(?=[^\s"']{{0,255}}\d)[^\s"']{{8,}}+""",
            r"[A-Za-z\d](?<!^[^=:]{1,32})",
            _HEX_PRESERVING_ALPHABETS,
        ),
        CharacterFormat(
            "access_key",
            rf"{_BEFORE}AKIA[A-Z\d]{{16}}{_AFTER}",
            "(?<=....).",
            (string.ascii_uppercase, "234567", "0189"),
        ),
        IbanFormat(
            "iban", f"{_BEFORE}(?:{'|'.join(_IBAN_PATTERNS)}){_AFTER}", r"(?<=....)\w"
        ),
        CardNumberFormat("card", card_pattern, r"(?<=.)\d(?=.)", _DIGITS),
        NorthAmericanPhoneFormat(
            "phone",
            rf"{_BEFORE}(?:\+1\d{{6}}|(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-])"
            rf"\d{{4}}{_AFTER}",
            r"\d(?!(?:\D*\d){10})",
        ),
        CharacterFormat(
            "foreign_phone",
            rf"{_BEFORE}\+[2-9](?:[ .()-]{{0,2}}\d){{7,14}}{_AFTER}",
            r"(?<=...)\d",
            _DIGITS,
        ),
        SsnFormat("ssn", rf"{_BEFORE}\d{{3}}-\d\d-\d{{4}}{_AFTER}"),
        Ipv4Format(
            "ipv4",
            rf"{_FIELD_START}{octet_pattern}(?:\.{octet_pattern}){{3}}{_FIELD_END}",
        ),
        CharacterFormat(
            "ipv6",
            rf"(?<!\w)(?:{_IPV6})(?!:?\w|\.\d)",
            r"(?<=....)\w",
            _HEX_PRESERVING_ALPHABETS,
        ),
        CharacterFormat(
            "mac",
            rf"(?<!\w){_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:?\w)",
            r"\w",
            _HEX_PRESERVING_ALPHABETS,
        ),
        DateFormat(
            "date", rf"{_BEFORE}(?:{_DATE_PATTERN})(?:(?=T\d)|{_AFTER})", layouts
        ),
    ]
