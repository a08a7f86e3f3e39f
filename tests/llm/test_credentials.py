"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from tests.llm.support import (
    corpus,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_scalable_plan, unordered
from wardledger.llm.credentials import find_secrets, redact_secrets
from wardledger.llm.queries import secret_findings

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP0123456789"

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def reference_findings(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(),
    )


def test_spans_match_reference_on_sample_and_adversarial_texts(spark, small):
    rng = random.Random(1)
    parts = [
        "token",
        "Secret",
        "API_KEY",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "𠀋",
        "AKIA",
    ]
    parts += ["abc", "Z9Z9Z9", HEX[:16], HEX, "token="]
    texts = read_texts(small)
    texts |= {-n: "".join(rng.choices(parts, k=n % 60)) for n in range(1, 400)}
    texts |= {
        -500: None,
        -501: generate_text(1, 100_000) + f" {HEX}" * 3000,
        -502: "a" * 300_000,
    }
    result = secret_findings(
        spark, {"documents": with_conflicting_columns(corpus(spark, texts))}
    )
    assert_scalable_plan(result)
    expected = [reference_findings(*row) for row in sorted(texts.items())]
    assert [row[:5] for row in unordered(result)] == expected


def test_owner_count_distinguishes_examples_from_live_credentials(spark, as_if_large):
    rows = [(n, f"see {ACCESS}", f"owner{n % 5}") for n in range(10)]
    rows += [(n, f"é {HEX}", None) for n in range(10, 20)]
    rows += [rows[-1], (20, "password=changeme123", "a"), (None, HEX, "b")]
    rows += [(21, "db://me:made-up@host ghp_" + "MadeUp0" * 5, "a")]
    findings_df = find_secrets(corpus(spark, rows)).drop("secret", "fingerprint")
    assert unordered(findings_df) == [
        *((n, "access", 4, 24, 10, 5, "example") for n in range(10)),
        *((n, "hex", 2, 34, 10, 1, "live") for n in range(10, 20)),
        (20, "assign", 0, 20, 1, 1, "placeholder"),
        (21, "url", 2, 16, 1, 1, "live"),
        (21, "vendor", 21, 60, 1, 1, "live"),
    ]


def test_redacts_only_live_credentials(spark):
    rows = [(1, f'𠀋 token = "{HEX}", x://me:made-up@h {ACCESS}', "a")]
    rows += [(2, ACCESS, "b"), (3, None, None)]
    documents = with_conflicting_columns(corpus(spark, [*rows, rows[0]])).withColumn(
        "n_chars", lit(-1)
    )
    redacted_df = redact_secrets(documents, example_owners=2, length_column="n_chars")
    assert redacted_df.dtypes == documents.dtypes
    assert unordered(redacted_df.select("doc_id", "text", "n_chars")) == [
        *[(1, f'𠀋 token = "<SECRET>", x://me:<SECRET>@h {ACCESS}', 60)] * 2,
        (2, ACCESS, -1),
        (3, None, -1),
    ]


def test_empty_input(spark):
    assert secret_findings(spark, {"documents": corpus(spark, [])}).collect() == []
