"""Tests for PII detection and redaction. All addresses and numbers here are fake test data."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from tests.llm.support import corpus, read_texts, with_conflicting_columns
from tests.support import tuples, unordered
from wardledger.llm.personal_data import find_personal_data_spans, redact_personal_data
from wardledger.llm.queries import personal_data_findings


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    doubled = [(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_findings(doc_id, text):
    spans = [
        [
            f"{pii_type}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def collect_spans(spark, *texts):
    spans_df = corpus(spark, enumerate(texts)).select(
        "doc_id", find_personal_data_spans(col("text"))
    )
    return [[tuple(span) for span in spans] for _, spans in sorted(spans_df.collect())]


def collect_redacted_texts(spark, texts):
    documents_df = corpus(spark, enumerate(texts))
    return dict(tuples(documents_df.select("text", redact_personal_data(col("text")))))


def test_spans_match_regex_reference_on_sample_and_adversarial_texts(spark, small):
    rng = random.Random(1)
    fragments = [
        "a",
        "b.c",
        "@",
        "@d.e",
        ".",
        "_",
        "-",
        " ",
        "+",
        "+1",
        "(",
        "𠀋",
        "1.2",
        "0255",
        "256",
    ]
    fragments += ["4111 1111 1111 1111", "5550", " version ", " example ", " test "]
    texts = read_texts(small)
    texts |= {-n: "".join(rng.choices(fragments, k=n % 70)) for n in range(1, 2000)}
    rows = sorted([*texts.items(), (-5000, None), (-1, texts[-1])])
    result_df = personal_data_findings(
        spark, {"documents": with_conflicting_columns(corpus(spark, rows))}
    )
    assert [row[:6] for row in unordered(result_df)] == [
        reference_findings(*row) for row in rows
    ]


def test_checksums_validate_matches_and_context_adjusts_confidence(spark):
    assert collect_spans(
        spark,
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
        "My Visa: 4111111111111111",
        "GB82 WEST 1234 5698 7654 32",
        "GB83WEST12345698765432",
        "version 1.2.3.4",
        "123-45-6789",
        "SSN 123-45-6789",
    ) == [
        [("card", 0, 19, 0.7)],
        [],
        [("card", 9, 25, 1.0)],
        [("iban", 0, 27, 0.8)],
        [],
        [("ip", 8, 15, 0.4)],
        [],
        [("ssn", 4, 15, 0.6)],
    ]


def test_redacts_ibans_and_cards_with_trailing_text(spark):
    expected = {
        "BE68 5390 0754 7034 2024": "<IBAN> 2024",
        "ES91 2100 0418 4502 0005 1332 100 EUR": "<IBAN> 100 EUR",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S.": "<IBAN>.",
        "BE69 5390 0754 7034 2024": "BE69 5390 0754 7034 2024",
        "4111 1111 1111 1111 12/26 123": "<DATED_CARD> 12/26 123",
        "4111 1111 1111 1112 12/26": "4111 1111 1111 1112 12/26",
    }
    assert collect_redacted_texts(spark, expected) == expected


def test_detects_local_phones_and_ipv6_without_false_positives(spark):
    non_pii_text = "at 12:30:45, x[1::2], Face::add and 00:1a:2b:3c:4d:5e"
    expected = {
        "Call (212) 555-0199 or 212.555.0198": "Call <LOCAL_PHONE> or <LOCAL_PHONE>",
        "lot 212-555-0199": "lot 212-555-0199",
        "from 2001:db8::8a2e:370:7334: refused": "from <IPV6>: refused",
        non_pii_text: non_pii_text,
    }
    assert collect_redacted_texts(spark, expected) == expected
    assert collect_spans(spark, "Call +1 (212) 555-0199") == [[("phone", 5, 22, 0.95)]]


def test_scans_long_repetitive_inputs_in_linear_time(spark):
    suffix = " a@b.co 1.2.3.4 +1 555 010 0199"
    actual = collect_spans(
        spark,
        "a" * 10**6 + suffix,
        "7" * 10**6 + ".1.1.1" + suffix,
        "1 " * 10**6 + suffix,
    )
    assert [[span[0] for span in spans] for spans in actual] == [
        ["email", "ip", "phone"]
    ] * 3


def test_redaction_covers_overlapping_spans(spark):
    documents_df = corpus(
        spark, {1: "é a@b.co or +1 10.20.30.40!", 2: "nothing", 3: None}
    )
    redacted_df = documents_df.select(redact_personal_data(col("text")))
    assert tuples(redacted_df) == [("é <EMAIL> or <PHONE>!",), ("nothing",), (None,)]


def test_empty_input(spark):
    assert (
        personal_data_findings(spark, {"documents": corpus(spark, [])}).collect() == []
    )
