"""Keyed, format-preserving pseudonymization of PII in text.

Each value is matched by regex, validated, parsed into symbols, permuted (see ``feistel``) and
written back in the same format. The mapping is one-to-one and consistent across documents, with no
lookup table to store or shuffle. Only built-in DataFrame functions are used.

Anyone with the key can recover the original values. The key's digest is enough to do the same, and
it appears in Spark query plans and event logs, so protect both. Names and street addresses are not
detected, and accented letters in the local part of an email address are left unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.feistel import permute, symbol
from tallylake.llm.frames import let


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one type of PII. Formats with the same ``kind`` share pseudonyms.

    ``read`` parses a match into symbols, or returns null if it is invalid. ``write`` builds the
    replacement from the match and the permuted values.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, repl: F.concat_ws("", prefix, repl),
    )
    return F.array_join(parts, "")


def _extract_digits(text: Column) -> Column:
    return _extract_matches(text, "[0-9]").cast("array<int>")


def _write_last_digits(match: Column, values: Column) -> Column:
    prefix = F.slice(
        _extract_digits(match), 1, F.size(_extract_digits(match)) - F.size(values)
    )
    return _replace_matches(
        match, "[0-9]", F.concat(prefix, values).cast("array<string>")
    )


def _to_decimal_symbols(digits: Column) -> Column:
    return F.transform(digits, lambda digit: symbol(digit, 0, 10))


def _read_alphanumeric(text: Column) -> Column:
    """Parse text into case-insensitive symbols, with separate ranges for digits and letters."""

    def to_symbol(char: Column) -> Column:
        letter = symbol(F.ascii(F.upper(char)), ord("A"), 26)
        return F.when(char <= "9", symbol(F.ascii(char), ord("0"), 10)).otherwise(
            letter
        )

    return F.transform(_extract_matches(text, _ALPHANUMERIC), to_symbol)


def _write_alphanumeric(text: Column, values: Column) -> Column:
    def restore_case(original: Column, value: Column) -> Column:
        return F.when(original >= "a", F.lower(F.char(value))).otherwise(F.char(value))

    return _replace_matches(
        text,
        _ALPHANUMERIC,
        F.zip_with(_extract_matches(text, _ALPHANUMERIC), values, restore_case),
    )


def _read_email(match: Column) -> Column:
    return _read_alphanumeric(F.substring_index(match, "@", 1))


def _write_email(match: Column, values: Column) -> Column:
    local_part = _write_alphanumeric(F.substring_index(match, "@", 1), values)
    return F.concat_ws("@", local_part, F.substring_index(match, "@", -1))


def _luhn_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for the payload digits."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    total = F.aggregate(
        F.transform(F.reverse(payload), luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.pmod(-total, F.lit(10))


def _read_card(match: Column) -> Column:
    """Parse a Luhn-valid card number, excluding the first digit (issuer type) and check digit."""
    payload = _extract_digits(F.left(match, F.length(match) - 1))
    is_valid = _luhn_digit(payload) == F.right(match, F.lit(1)).cast("int")
    return F.when(is_valid, _to_decimal_symbols(F.slice(payload, 2, F.size(payload))))


def _write_card(match: Column, values: Column) -> Column:
    payload = F.concat(F.slice(_extract_digits(match), 1, 1), values)
    return _write_last_digits(match, F.array_append(payload, _luhn_digit(payload)))


def _build_five_group_card_format(start: int) -> PiiFormat:
    """Build a format for a card at ``start`` in five four-digit groups, e.g. a year and a card."""

    def extract_card(match: Column) -> Column:
        return F.substring(match, start, 19)

    def write(match: Column, values: Column) -> Column:
        return F.overlay(match, _write_card(extract_card(match), values), start)

    pattern = r"\d{4}(?:[ -]\d{4}){4}(?![ -]\d)"
    return PiiFormat(
        "card", pattern, lambda match: _read_card(extract_card(match)), write
    )


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Grouped IBANs end at their country's length even if groups follow."""

    def build_grouped_pattern(length: int, countries: str) -> str:
        groups, remainder = divmod(length - 4, 4)
        suffix = f" [0-9A-Z]{{{remainder}}}" if remainder else ""
        return rf"(?:{'|'.join(countries.split())})\d\d(?: [0-9A-Z]{{4}}){{{groups}}}{suffix}"

    by_country = "|".join(
        build_grouped_pattern(*entry) for entry in _IBAN_COUNTRIES.items()
    )
    fallback = r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{by_country}|{fallback})"


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    chars = _extract_matches(F.concat(account, country, F.lit("00")), _ALPHANUMERIC)
    return F.lpad(
        (98 - F.aggregate(chars, F.lit(0), update_mod97)).cast("string"), 2, "0"
    )


def _read_iban(match: Column) -> Column:
    country = F.substring(match, 1, 2)
    account = F.substr(match, F.lit(5))
    is_valid = _iban_check_digits(country, account) == F.substring(match, 3, 2)
    return F.when(is_valid, _read_alphanumeric(account))


def _write_iban(match: Column, values: Column) -> Column:
    country = F.substring(match, 1, 2)
    return let(
        _write_alphanumeric(F.substr(match, F.lit(5)), values),
        lambda account: F.concat(
            country, _iban_check_digits(country, account), account
        ),
    )


def _read_social_security(match: Column) -> Column:
    area, group, serial = (F.split(match, "-")[index].cast("int") for index in range(3))
    # Area 666 is never issued, so shift higher area numbers down by one.
    area_symbol = symbol(area - (area > 666).cast("int"), 1, 898)
    return F.array(area_symbol, symbol(group, 1, 99), symbol(serial, 1, 9999))


def _write_social_security(_: Column, values: Column) -> Column:
    area = values[0] + (values[0] >= 666).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[1], values[2])


def _read_nanp_phone(match: Column) -> Column:
    def to_symbol(digit: Column, index: Column) -> Column:
        # Area codes and exchanges start with 2 to 9.
        leading = F.when(digit < 2, symbol(digit, 0, 2)).otherwise(symbol(digit, 2, 8))
        return F.when(index.isin(0, 3), leading).otherwise(symbol(digit, 0, 10))

    return F.transform(F.slice(_extract_digits(match), -10, 10), to_symbol)


def _read_international_phone(match: Column) -> Column:
    """Parse all digits except the first three, which contain the country code."""
    return _to_decimal_symbols(F.slice(_extract_digits(match), 4, 12))


def _read_ip(match: Column) -> Column:
    def to_symbol(octet: Column) -> Column:
        short = F.when(octet < 10, symbol(octet, 0, 10)).when(
            octet < 100, symbol(octet, 10, 90)
        )
        return short.otherwise(symbol(octet, 100, 156))

    return F.transform(F.split(match, r"\.").cast("array<int>"), to_symbol)


def _write_ip(_: Column, values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ".")


def _build_date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099, a range of exactly 17 * 4297 days."""
    epoch, stride = date(1900, 1, 1), 4297

    def read(match: Column) -> Column:
        days = F.datediff(F.try_to_date(match, date_format), F.lit(epoch))
        symbols = F.array(
            symbol(F.floor(days / stride), 0, 17), symbol(days % stride, 0, stride)
        )
        return F.when(days.isNotNull(), symbols)

    def write(_: Column, values: Column) -> Column:
        return F.date_format(
            F.date_add(F.lit(epoch), values[0] * stride + values[1]), date_format
        )

    return PiiFormat("date", pattern, read, write)


_ALPHANUMERIC = "[0-9A-Za-z]"
_ACCENTED = r"À-ÖØ-öø-ɏ\u0300-\u036f"
_MAIL_DOMAIN = rf"(?:[0-9A-Za-z{_ACCENTED}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SLASHED_DATE = rf"\d\d/\d\d/{_YEAR}"
# Country codes from the ISO 13616 registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Order matters: the first format that matches and passes validation is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"[0-9A-Za-z][\w{_ACCENTED}.%+-]{{0,63}}+@{_MAIL_DOMAIN}",
        _read_email,
        _write_email,
    ),
    PiiFormat("iban", _build_iban_pattern(), _read_iban, _write_iban),
    _build_five_group_card_format(1),
    _build_five_group_card_format(6),
    PiiFormat(
        "card",
        r"\d{16}|\d{4}(?:[ -]\d{4}){3}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _read_card,
        _write_card,
    ),
    PiiFormat(
        "social_security",
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}",
        _read_social_security,
        _write_social_security,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}",
        _read_nanp_phone,
        _write_last_digits,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ ()-]{0,2}\d){7,14}",
        _read_international_phone,
        _write_last_digits,
    ),
    PiiFormat("ip", rf"(?:{_OCTET}\.){{3}}{_OCTET}", _read_ip, _write_ip),
    _build_date_format(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    _build_date_format(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
    _build_date_format(_SLASHED_DATE, "dd/MM/yyyy"),
    _build_date_format(_SLASHED_DATE, "MM/dd/yyyy"),
    _build_date_format(rf"[1-9]\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
    _build_date_format(rf"{_MONTH} [1-9]\d?, {_YEAR}", "MMMM d, yyyy"),
)


def _build_pii_pattern(formats: Sequence[PiiFormat]) -> str:
    """Combine the formats into a single regex.

    Values inside a longer word, decimal number or version are excluded. A time may follow a date.
    """
    alternation = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    return rf"(?<!{_ALPHANUMERIC})(?<!\d\.)(?:{alternation})(?:(?=T\d\d:)|(?!{_ALPHANUMERIC}|\.\d))"


def _build_case_when(cases: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases, F)


def _pseudonymize_match(
    match: Column, key: str, inverse: bool, formats: Sequence[PiiFormat]
) -> Column:
    """Return a struct of the match's ``kind`` and replacement ``text``.

    An invalid match has a null kind and keeps its original text.
    """

    def parse(index: int, fmt: PiiFormat) -> Column:
        symbols = F.when(match.rlike(rf"^(?:{fmt.pattern})\z"), fmt.read(match))
        fields = [F.lit(index).alias("index"), F.lit(fmt.kind).alias("kind")]
        return F.struct(*fields, symbols.alias("symbols"))

    def rewrite(parsed: Column) -> Column:
        def write(values: Column) -> Column:
            indexed = enumerate(formats)
            return _build_case_when(
                [(parsed["index"] == i, fmt.write(match, values)) for i, fmt in indexed]
            )

        replacement = let(
            permute(parsed["symbols"], key, parsed["kind"], inverse), write
        )
        return F.struct(
            parsed["kind"].alias("kind"), F.coalesce(replacement, match).alias("text")
        )

    candidates = F.array(*(parse(*entry) for entry in enumerate(formats)))
    return let(
        F.get(F.filter(candidates, lambda x: x["symbols"].isNotNull()), 0), rewrite
    )


def pseudonymize_text(
    text: Column,
    key: str,
    inverse: bool = False,
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replaced PII ``kinds``, in text order.

    Set ``inverse`` to restore the values with the same key. Two cases are still replaced even
    though the pseudonym may parse as a different format and then cannot be restored: a date such as
    03/25/2020 that is only valid month-first, and a grouped card number immediately after another
    four-digit group.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    pattern = _build_pii_pattern(formats)

    def build_result(replacements: Column) -> Column:
        rewritten = F.when(
            F.size(replacements) > 0,
            _replace_matches(text, pattern, replacements["text"]),
        ).otherwise(text)
        return F.struct(
            rewritten.alias("text"),
            F.array_compact(replacements["kind"]).alias("kinds"),
        )

    # Cheap prefilter: every format contains a digit or "@", and most prose has neither.
    matches = F.when(text.rlike("[0-9@]"), _extract_matches(text, pattern)).otherwise(
        F.array()
    )
    return let(
        F.transform(
            matches, lambda match: _pseudonymize_match(match, key, inverse, formats)
        ),
        build_result,
    )


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Apply ``pseudonymize_text`` to the ``text`` column and add ``pii_kinds``.

    Null texts and texts without PII are unchanged and get an empty ``pii_kinds``. Texts are not
    truncated, and duplicate rows get the same result. An existing ``pii_kinds`` column is
    overwritten, other columns are preserved, and empty input returns no rows.
    """
    result = docs.withColumn(
        "pii_kinds", pseudonymize_text(F.col("text"), key, inverse)
    )
    return result.withColumns(
        {"text": result["pii_kinds.text"], "pii_kinds": result["pii_kinds.kinds"]}
    )
