"""Detect personal data (PII) using regex matching, validation and context scoring.

Detection and redaction are column expressions that process each row independently of other rows and
columns. Every pattern runs in linear time, even on adversarial input.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"

Span = tuple[str, int, int, float]

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 16
_SUPPORT, _DOUBT = 0.3, 0.2
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

# Country codes by IBAN length, excluding spaces (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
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


class Recognizer(NamedTuple):
    """Detection rule for one kind of personal data."""

    kind: str
    hint: str
    """RE2 prefilter that must match any text containing such a span. Other texts are skipped."""
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    supporting: str
    """Context words that raise the score."""
    doubting: str
    """Context words that lower the score."""

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                yield self.kind, *match.span(), self._score_at(text, *match.span())

    def _score_at(self, text: str, start: int, end: int) -> float:
        left_context = text[max(start - _CONTEXT_BEFORE, 0) : start]
        words = set(
            _WORD_PATTERN.findall(
                f"{left_context} {text[end : end + _CONTEXT_AFTER]}".lower()
            )
        )
        boost = _SUPPORT * bool(words.intersection(self.supporting.split()))
        penalty = _DOUBT * bool(words.intersection(self.doubting.split()))
        return round(min(self.score + boost - penalty, 1.0), 2)


def is_card_number(text: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def is_iban(text: str) -> bool:
    """Check for 15 to 34 characters, excluding spaces, with a valid IBAN mod-97 checksum."""
    normalized = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4])
    return 15 <= len(normalized) <= 34 and int(number) % 97 == 1


def is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6_address(text: str) -> bool:
    """Check for a valid IPv6 address with at least three groups.

    Shorter matches, such as ``1::2``, are usually source code.
    """
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(text.replace(":", " ").split()) >= 3


def is_social_security_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _build_iban_pattern() -> str:
    """Build the IBAN regex.

    Known countries match their fixed length, even if more groups follow. Other countries match up
    to the last group.
    """
    country_patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
    )
    return (
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"
    )


RECOGNIZERS = (
    # Words without a domain also match and then fail validation, so each is scanned only once.
    Recognizer(
        "email",
        r"@[A-Za-z0-9-]+\.",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda text: "@" in text,
        0.85,
        "email mail mailto contact write",
        "example sample placeholder",
    ),
    Recognizer(
        "ip",
        r"[0-9](\.[0-9]+){3}",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        0.6,
        "ip address host client login",
        "version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9]([ -]?[0-9]){12}",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        0.7,
        "card credit debit visa mastercard cvv expires",
        "isbn imei order tracking test",
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
        0.65,
        "phone tel telephone call mobile fax",
        "example latitude longitude offset",
    ),
    Recognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        _build_iban_pattern(),
        is_iban,
        0.8,
        "iban account bank transfer",
        "example sample test",
    ),
    # The "card" pattern consumes a trailing expiry month as two extra digits and fails validation.
    Recognizer(
        "dated_card",
        r"[0-9] [01][0-9]/[0-9]{2}",
        r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?= [01][0-9]/[0-9]{2})",
        is_card_number,
        0.7,
        "card credit debit visa mastercard cvv",
        "isbn imei order tracking test",
    ),
    Recognizer(
        "ipv6",
        r":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!:?\w)",
        is_ipv6_address,
        0.6,
        "ip ipv address host client login",
        "example fingerprint",
    ),
    # These numbers have no checksum, so they need supporting context to pass the default threshold.
    Recognizer(
        "local_phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda text: _extract_digits(text)[0] > "1",
        0.3,
        "phone tel telephone call mobile fax",
        "example part order serial",
    ),
    Recognizer(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_social_security_number,
        0.3,
        "ssn social security taxpayer",
        "part order serial",
    ),
)


def find_personal_data_spans(
    text: Column,
    *,
    min_score: float = 0.4,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return a ``SPANS_TYPE`` column of the spans scoring at least ``min_score``.

    Spans are ordered by recognizer, then start offset. Within a kind, matches are leftmost and
    non-overlapping, and substrings of a rejected match are not retried. Offsets are in code points,
    with an exclusive end. With the defaults, a valid email, IP address, card, phone number or IBAN
    is reported regardless of context. Null or empty text has no spans, and invalid UTF-8 is decoded
    as U+FFFD.
    """

    @arrow_udf(SPANS_TYPE)
    def personal_data(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts, recognizers, min_score), _SPANS_ARROW_TYPE)

    return personal_data(make_valid_utf8(text))


def redact_personal_data(
    text: Column,
    *,
    min_score: float = 0.4,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Replace the spans from ``find_personal_data_spans`` with tags such as ``<EMAIL>``.

    Overlapping spans get the first span's tag. Null stays null, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        detections = zip(texts, _detect_spans(texts, recognizers, min_score))
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in detections
        ]
        return pc.coalesce(pa.array(masked, texts.type), texts)

    return redacted(make_valid_utf8(text))


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = _find_matching_indices(
        texts, "|".join(recognizer.hint for recognizer in recognizers)
    )
    texts = texts.take(candidate_rows)
    for recognizer in recognizers:
        for row in _find_matching_indices(texts, recognizer.hint):
            spans = recognizer.spans(texts[row].as_py())
            spans_by_row[candidate_rows[row]] += [
                span for span in spans if span[-1] >= min_score
            ]
    return spans_by_row


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_numpy()


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
