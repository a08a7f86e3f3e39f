"""Secret detection that distinguishes likely live credentials from widely copied examples.

A real credential belongs to one owner, while a tutorial key appears under many. Each candidate is
therefore hashed, and its repositories and owners are counted across the corpus. Only built-in
Spark functions are used, and no secret is shuffled or stored in plaintext.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    instr,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from wardledger.llm.corpus import (
    replace_invalid_utf8,
    select_texts_with_id,
    replace_spans,
    apply_text_edits,
)
from wardledger.operators.joins import lookup_join
from wardledger.sources.workspace import materialize


class SecretRule(NamedTuple):
    """A regex rule. Capture ``group`` holds the secret, which needs at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


# Assignments to credential-like names, and the published formats of common keys and tokens.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}+"),
    SecretRule("hex", r"[0-9a-f]{32,}+"),
    SecretRule(
        "vendor", r"(?:gh[pousr]_|glpat-|xox[abpr]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}+"
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url", r"://[^\s/:@]++:([^\s/@]++)@", group=1, shortest=3),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]*+)",
        group=1,
    ),
)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# Common placeholder values used instead of a real secret.
_PLACEHOLDER_PATTERN = r"(?i)example|change_?me|placeholder|redacted|your[_-]|xxxxx"
_MIN_DISTINCT_CHARS = 4


def find_secrets(
    documents: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 5,
    rules: Sequence[SecretRule] = SECRET_RULES,
) -> DataFrame:
    """Return one row per rule match. Matches are leftmost and non-overlapping within each kind.

    The output has ``doc_id``, ``kind``, the ``start`` and exclusive ``end`` of the full match in
    code points, and a ``secret`` struct with the same offsets for the secret itself. It also has
    the secret's SHA-256 ``fingerprint``, the number of distinct ``repositories`` and ``owners``
    containing it, and a ``verdict``: ``example`` for at least ``example_owners`` owners,
    ``placeholder`` for obvious dummy values, and ``live`` otherwise. ``owner`` and ``repository``
    are column names.

    Null text is treated as empty and invalid UTF-8 as U+FFFD. Null owners count as one owner, and
    an owner's null repositories as one repository. Rows with a null id are dropped, duplicate rows
    count once, and other columns are ignored.
    """
    texts = select_texts_with_id(
        documents, owner=col(owner), repository=col(repository)
    )
    candidates = materialize(_find_candidates(replace_invalid_utf8(texts), rules))
    fingerprint_counts = (
        candidates.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )
    verdict = when(col("owners") >= example_owners, EXAMPLE).when(
        col("filler"), PLACEHOLDER
    )
    return lookup_join(
        candidates, fingerprint_counts, "fingerprint", row_id="doc_id"
    ).select(
        *(
            "doc_id",
            "kind",
            "start",
            "end",
            "secret",
            "fingerprint",
            "repositories",
            "owners",
        ),
        verdict.otherwise(LIVE).alias("verdict"),
    )


def redact_secrets(
    documents: DataFrame,
    *,
    mask: str = "<SECRET>",
    length_column: str | None = None,
    **options,
) -> DataFrame:
    """Mask each secret that ``find_secrets`` classifies as live, keeping all rows and columns.

    Overlapping secrets share one mask. If ``length_column`` exists, it is updated to the new
    character count. Rows without live secrets, including those with null text, are unchanged.
    """
    findings = find_secrets(documents, **options)
    live_secrets = findings.filter(col("verdict") == LIVE).select("doc_id", "secret.*")
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        live_secrets.withColumn(
            "opens", coalesce(col("start") >= previous_max_end, lit(True))
        )
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )

    def mask_secrets(text: Column, secret_spans: Column) -> Column:
        return replace_spans(make_valid_utf8(text), secret_spans, mask)

    return apply_text_edits(documents, spans, mask_secrets, length_column)


def _find_candidates(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Find candidate secrets. End offsets are a running sum of match and gap lengths."""

    def build_rule_matches(rule_index: int, rule: SecretRule) -> Column:
        raw_matches = col("found")[rule_index]

        def build_match_struct(match: Column, gap: Column) -> Column:
            secret = regexp_extract(match, rule.pattern, rule.group)
            distinct_chars = size(array_distinct(split(secret, "")))
            return struct(
                lit(rule.kind).alias("kind"),
                length(gap).alias("gap"),
                length(match).alias("length"),
                length(secret).alias("secret_length"),
                (instr(reverse(match), reverse(secret)) - 1).alias("tail"),
                (length(secret) >= rule.shortest).alias("passes"),
                sha2(secret, 256).alias("fingerprint"),
                (
                    secret.rlike(_PLACEHOLDER_PATTERN)
                    | (distinct_chars < _MIN_DISTINCT_CHARS)
                ).alias("filler"),
            )

        gaps = F.slice(split("text", rule.pattern), 1, size(raw_matches))
        return zip_with(
            raw_matches,
            when(size(raw_matches) > 0, gaps).otherwise(raw_matches),
            build_match_struct,
        )

    matches_by_rule = array(
        *(regexp_extract_all("text", lit(rule.pattern), 0) for rule in rules)
    )
    matches = concat(
        *(build_rule_matches(*indexed_rule) for indexed_rule in enumerate(rules))
    )
    key_columns = ["doc_id", "owner", "repository"]
    match_window = Window.partitionBy(*key_columns, "kind").orderBy("number")
    return (
        texts.withColumn("found", matches_by_rule)
        .select(*key_columns, posexplode(matches).alias("number", "match"))
        .select(*key_columns, "number", "match.*")
        .repartition("doc_id")
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + col("length")).over(match_window).cast("int")
        )
        .filter("passes")
        .selectExpr(
            *key_columns,
            *("kind", "end - length AS start", "end", "fingerprint", "filler"),
            "struct(end - tail - secret_length AS start, end - tail AS end) AS secret",
        )
    )
