import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import concat, lit

from marketscreen.llm import queries
from marketscreen.llm.feistel import FeistelCipher
from marketscreen.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.corpora import LONG_TEXT, numbered, get_executed_plan

# The key and all PII in this module are synthetic test data.
KEY = b"test key"
VALID_PII = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "+1 (316) 555-0121": "phone",
    "316.555.0121": "phone",
    "+1 (091) 555-0121": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "Jo.Doe-7@example.com": "email",
}
INVALID_PII = [
    "4111 1111 1111 1112",
    "GB83 WEST 1234 5698 7654 32",
    "666-05-1120",
    "(116) 555-0121",
    "192.0.2.256",
    "1.192.0.2.17",
    "1900-02-29",
    "a4111111111111111f",
]


def pseudonymize_texts(spark, texts, key=KEY):
    return [row.text for row in pseudonymize(numbered(spark, texts), key).collect()]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [1, 2, 10, 97, 256])
def test_cipher_is_invertible_permutation_without_fixed_points(size):
    permuted = [FeistelCipher(KEY).permute(number, size, "t") for number in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(KEY, -1).permute(value, size, "t") for value in permuted
    ] == list(range(size))
    assert size == 1 or all(value != number for number, value in enumerate(permuted))


def test_replaces_valid_pii_and_preserves_format(spark):
    rows = pseudonymize(
        numbered(spark, [f"é😀 {value}." for value in VALID_PII]), KEY
    ).collect()
    for (value, kind), row in zip(VALID_PII.items(), rows, strict=True):
        assert row.pii_spans == [(kind, 3, 3 + len(value))]
        assert row.text[3:-1] != value
        assert shape(row.text) == shape(f"é😀 {value}.")


def test_pseudonyms_pass_validation_for_their_pii_type(spark):
    values = [
        "4111111111111111",
        "GB82WEST12345698765432",
        "192.0.2.17",
        "2000-02-29T10:30",
    ]
    card, iban, address, timestamp = pseudonymize_texts(spark, values)
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(card[::-1])
    )
    assert sum(map(int, luhn_digits)) % 10 == 0
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(address)
    assert datetime.fromisoformat(timestamp).date() != date(2000, 2, 29)


def test_pseudonyms_are_consistent_across_formats(spark):
    pseudonyms = dict(zip(VALID_PII, pseudonymize_texts(spark, list(VALID_PII))))
    card, email = pseudonymize_texts(
        spark, ["4111-1111-1111-1111", "jo.doe-7@EXAMPLE.com"]
    )
    assert digits(card) == digits(pseudonyms["4111 1111 1111 1111"])
    assert email.lower() == pseudonyms["Jo.Doe-7@example.com"].lower()
    assert digits(pseudonyms["+1 (316) 555-0121"]) == "1" + digits(
        pseudonyms["316.555.0121"]
    )
    day = date.fromisoformat(pseudonyms["2000-02-29"])
    assert (pseudonyms["29.02.2000"], pseudonyms["02/29/2000"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_different_keys_produce_different_pseudonyms(spark):
    assert not {*pseudonymize_texts(spark, list(VALID_PII))} & {
        *pseudonymize_texts(spark, list(VALID_PII), b"other")
    }


def test_invalid_pii_is_unchanged(spark):
    assert pseudonymize_texts(spark, INVALID_PII) == INVALID_PII


def test_depseudonymize_restores_original_text(spark, small_data, sample_docs):
    docs = numbered(spark, [" ".join(VALID_PII), ", ".join([*VALID_PII, *INVALID_PII])])
    assert (
        depseudonymize(pseudonymize(docs, KEY), KEY).drop("pii_spans").collect()
        == docs.collect()
    )

    pseudonymized = queries.pseudonymized_documents(spark, small_data)
    restored = depseudonymize(
        pseudonymized, queries.SAMPLE_PSEUDONYM_KEY.encode()
    ).select("doc_id", "text")
    assert dict(restored.collect()) == {row.doc_id: row.text for row in sample_docs}


def test_replaces_all_emails_phones_and_ips_in_sample(spark, small_data, sample_docs):
    def extract_pii(rows):
        pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
        return {value for row in rows for value in re.findall(pattern, row.text)}

    pseudonyms = extract_pii(
        queries.pseudonymized_documents(spark, small_data).collect()
    )
    assert len(pseudonyms) == len(extract_pii(sample_docs)) > 0
    assert not pseudonyms & extract_pii(sample_docs)


def test_preserves_edge_case_rows_without_shuffle(odd_docs):
    result = pseudonymize(odd_docs, KEY)
    assert result.drop("pii_spans").collect() == odd_docs.drop("pii_spans").collect()
    assert all(row.pii_spans == [] for row in result.collect())
    assert "Exchange" not in get_executed_plan(result)

    docs_with_date = odd_docs.filter("doc_id = 4").withColumn(
        "text", concat("text", lit(" 2000-02-29"))
    )
    assert pseudonymize(docs_with_date, KEY).first().pii_spans == [
        ("date", len(LONG_TEXT) + 1, len(LONG_TEXT) + 11)
    ]


def test_empty_input_returns_no_rows_and_empty_key_raises(no_docs):
    assert pseudonymize(no_docs, KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(no_docs, b"")
