"""Test that pseudonyms are format-preserving, consistent and reversible. All data is synthetic."""

import re
from datetime import datetime
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from tallylake.llm.feistel import permute, symbol
from tallylake.llm.pseudonyms import pseudonymize
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
)

KEY = "made up for the test"
PII_TYPE_BY_VALUE = {
    "Jo.Doe+7@mail.example.com": "email",
    "josé.garcía@example.com": "email",
    "anna@müller.example": "email",
    "BE68 5390 0754 7034": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "123-45-6789": "social_security",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.41": "ip",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "29/02/2024": "date",
    "29 February 2024": "date",
    "February 29, 2024": "date",
}
NON_PII_SAMPLES = """2023-02-29 31/04/2020 256.1.1.1 1.2.3.4.5 666-12-3456 378282246310006 4111111111111112
    DE00370400440532013000 0.4111111111111111 a4111111111111111 version 4.0 of 1999 @home"""


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    rows = [
        (doc_id, f"Is it {value}.") for doc_id, value in enumerate(PII_TYPE_BY_VALUE)
    ]
    result_rows = (
        pseudonymize(make_documents_df(spark, rows), KEY).orderBy("doc_id").collect()
    )
    assert [row.pii_kinds for row in result_rows] == [
        [pii_type] for pii_type in PII_TYPE_BY_VALUE.values()
    ]
    return {value: row.text[6:-1] for value, row in zip(PII_TYPE_BY_VALUE, result_rows)}


def luhn_remainder(card_number: str) -> int:
    digits = [int(digit) for digit in re.findall(r"\d", card_number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def test_feistel_network_is_a_keyed_permutation(spark):
    id_col = F.col("id")
    symbols = F.array(
        symbol(id_col % 7, 0, 7), symbol(id_col % 4 + 5, 5, 4), symbol(id_col % 9, 0, 9)
    )
    columns = [
        permute(symbols, key, F.lit(domain)) for key, domain in ("ax", "bx", "ay")
    ]
    rows = spark.range(252).select(symbols["value"], *columns).collect()
    plaintext, *permuted = (
        [tuple(values) for values in column] for column in zip(*rows)
    )
    assert all(sorted(column) == sorted(plaintext) for column in permuted)
    for other in (plaintext, *permuted[1:]):
        assert sum(left == right for left, right in zip(permuted[0], other)) < 8


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(replaced):
    def get_format_mask(text: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    for value, pseudonym in replaced.items():
        assert pseudonym != value
        assert (
            get_format_mask(pseudonym) == get_format_mask(value) or "February" in value
        )
        if PII_TYPE_BY_VALUE[value] == "card":
            assert (pseudonym[0], luhn_remainder(pseudonym)) == (value[0], 0)
        if PII_TYPE_BY_VALUE[value] == "iban":
            rearranged_iban = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert (
                int("".join(str(int(char, 36)) for char in rearranged_iban)) % 97 == 1
            )
    assert ip_address(replaced["192.0.2.41"])


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        replaced["4111-1111-1111-1111"].replace("-", "") == replaced["4111111111111111"]
    )
    assert (
        replaced["+1 (202) 555-0143"][4:].replace(") ", "-") == replaced["202-555-0143"]
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%d %B %Y", "%B %d, %Y"]
    dates = [
        pseudonym
        for value, pseudonym in replaced.items()
        if PII_TYPE_BY_VALUE[value] == "date"
    ]
    assert (
        len(
            {datetime.strptime(*pair) for pair in zip(dates, date_formats, strict=True)}
        )
        == 1
    )


def test_document_pseudonymization_is_reversible_with_key(spark, replaced):
    def build_text(values) -> str:
        return f"{generate_text(30_000, 1)} {', '.join(values)}\n{NON_PII_SAMPLES}"

    rows = with_edge_case_rows(
        [build_text(PII_TYPE_BY_VALUE), NON_PII_SAMPLES, "2024-02-29T08:00"]
    )
    docs_df = make_documents_df(spark, rows)
    masked_df = pseudonymize(docs_df, KEY)
    expected = [
        build_text(replaced.values()),
        NON_PII_SAMPLES,
        f"{replaced['2024-02-29']}T08:00",
    ]
    assert masked_df.columns == docs_df.columns
    assert to_sorted_tuples(masked_df.select("doc_id", "text")) == sort_rows(
        with_edge_case_rows(expected)
    )
    restored_df = pseudonymize(
        make_documents_df(spark, with_edge_case_rows(expected)), KEY, inverse=True
    )
    assert to_sorted_tuples(restored_df.select("doc_id", "text")) == sort_rows(rows)


def test_email_local_part_is_replaced_around_accented_characters(replaced):
    assert not re.search("jos|garc", replaced["josé.garcía@example.com"])


def test_detects_pii_adjacent_to_numbers_and_words(spark, replaced):
    iban = "BE68 5390 0754 7034"
    card = "4111-1111-1111-1111"
    date = "2024-02-29"
    lines = [
        [iban, "100", "EUR"],
        [iban, "BANK"],
        [iban, iban],
        [iban, date],
        ["2024", card],
        [card, "1226"],
        [card, card],
        [card, date],
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(line)) for doc_id, line in enumerate(lines)]
    )
    expected = [" ".join(replaced.get(part, part) for part in line) for line in lines]
    assert to_sorted_tuples(
        pseudonymize(docs_df, KEY).select("doc_id", "text")
    ) == list(enumerate(expected))


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert pseudonymize(make_documents_df(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents_df(spark, []), "")
