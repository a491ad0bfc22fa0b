"""Tests that pseudonymization preserves format and validity, maps equal values consistently, and is reversible.

The secret and all PII in this module are synthetic test data.
"""

import re
from collections import Counter
from datetime import datetime

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_line,
    with_conflicting_columns,
)
from tests.sessions import create_session_with_settings
from walletlens.llm.feistel import Feistel
from walletlens.llm.jobs import PSEUDONYM_SECRET, pseudonymize_documents
from walletlens.llm.pseudonyms import pseudonymize, restore, rewrite_text

SECRET = "made up for the test"
CIPHER = Feistel.from_secret(SECRET)
INVERSE = Feistel.from_secret(SECRET, backwards=True)

VALID_PII = [
    *[
        ("card", "4111111111111111"),
        ("card", "5555-5555-5555-4444"),
        ("card", "3782 822463 10005"),
    ],
    *[
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432"),
        ("ssn", "078-05-1120"),
    ],
    *[
        ("phone", "+1 (202) 555-0143"),
        ("phone", "202-555-0143"),
        ("phone", "+44 20 7946 0958"),
    ],
    *[
        ("ip_address", "192.0.2.33"),
        ("email", "Jo.Doe+7@mail9.example.com"),
        ("email", "müller@bücher.example"),
    ],
    *[
        ("date", "2020-02-29"),
        ("date", "31.12.1999"),
        ("date", "07/04/1976"),
        ("date", "25/12/2001"),
    ],
]
INVALID_PII = [
    *[
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-12-3456",
        "300.1.1.1",
        "1.2.3.4.5",
        "2021-02-29",
    ],
    *[
        "1492-10-12",
        "13/13/2001",
        "version 4.0",
        "ab4111111111111111",
        "0.4111111111111111",
        "@handle",
        "+12",
    ],
]


def pseudonymize_text(text, cipher=CIPHER):
    return rewrite_text(text, cipher)[0]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_network_is_an_invertible_permutation(size):
    permuted = [CIPHER.permute(value, size, "tweak") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [INVERSE.permute(value, size, "tweak") for value in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(("kind", "value"), VALID_PII)
def test_replaces_valid_pii_and_preserves_format(kind, value):
    text = f"é (see {value}), or {value}."
    rewritten, spans = rewrite_text(text, CIPHER)
    first, second = (rewritten[start:end] for _, start, end in spans)
    assert (
        first == second != value
        and shape(rewritten) == shape(text)
        and {span[0] for span in spans} == {kind}
    )
    assert rewrite_text(rewritten, INVERSE) == (text, spans)
    assert pseudonymize_text(text, Feistel.from_secret("another")) != rewritten


@pytest.mark.parametrize("text", INVALID_PII)
def test_leaves_invalid_pii_unchanged(text):
    assert rewrite_text(text, CIPHER) == (text, [])


@pytest.mark.parametrize("separator", [" ", "\n", ", "])
def test_adjacent_values_are_pseudonymized_independently(separator):
    for _, left in VALID_PII:
        for _, right in VALID_PII:
            assert pseudonymize_text(left + separator + right) == pseudonymize_text(
                left
            ) + separator + pseudonymize_text(right)


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert re.sub(
        r"\D", "", pseudonymize_text("+1 (202) 555-0143")
    ) == "1" + pseudonymize_text("202.555.0143").replace(".", "")
    assert pseudonymize_text("JO@EXAMPLE.COM").lower() == pseudonymize_text(
        "jo@example.com"
    )
    date_formats = {"2001-03-04": "%Y-%m-%d", "4.3.2001": "%d.%m.%Y"}
    date_formats |= {"March 4, 2001": "%B %d, %Y", "04 Mar 2001": "%d %b %Y"}
    assert (
        len(
            {
                datetime.strptime(pseudonymize_text(text), fmt)
                for text, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{random_line(1, 400_000)} 192.0.2.33"
    stress_rows = [(11, "1" * 300_000), (12, "a" * 300_000 + "@"), (13, "1." * 100_000)]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *stress_rows, (10, long_text), (10, long_text)]
        ),
        "replaced",
    )
    rows = pseudonymize(docs, SECRET).collect()
    rewritten_row = (
        10,
        long_text.replace("192.0.2.33", pseudonymize_text("192.0.2.33")),
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [*EDGE_CASE_ROWS, *stress_rows, rewritten_row, rewritten_row]
    )
    assert all(
        row.replaced
        == [("ip_address", len(long_text) - 10, len(long_text))] * (row.doc_id == 10)
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert pseudonymize(make_documents_df(spark, []), SECRET).collect() == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(docs, "")


def test_job_replaces_all_pii_and_round_trips(spark, corpus_dir, sample_texts):
    result_df = pseudonymize_documents(
        create_session_with_settings(spark, {PSEUDONYM_SECRET: SECRET}), corpus_dir
    )
    pii_pattern = re.compile(
        r"[a-z0-9.]+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    rows = result_df.collect()
    assert any(row.n_replaced for row in rows)
    for row in rows:
        assert not any(
            value in row.text for value in pii_pattern.findall(sample_texts[row.doc_id])
        )
        assert (row.text == sample_texts[row.doc_id]) == (row.n_replaced == 0)
    assert {
        row.doc_id: row.text for row in restore(result_df, SECRET).collect()
    } == sample_texts
