"""Patient extract delivery: compute the extract, save it as CSV and report on the output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import PurePath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, when

from wardledger.functions.money import percent_half_even
from wardledger.operators.profiling import is_missing
from wardledger.operators.stacking import union_by_name
from wardledger.plans.extracts.patient import extract_patients, largest_balance_first
from wardledger.schemas import LONG, TEXT, layout
from wardledger.settings import resolve_run_date
from wardledger.sources import files
from wardledger.sources.csv_files import read_csv, write_csv
from wardledger.sources.database import MissingJdbcLibrary
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Location, Source, open_source
from wardledger.sources.workspace import (
    checkpoint,
    materialize,
    new_output_path,
    observe_metrics,
)
from wardledger.sql.audit import AUDIT_FOLDER, AuditLog
from wardledger.sql.runner import SqlRunner
from wardledger.synthetic.generator import generate_flat_rows

EXTRACT_NAME = "raw-data.csv"

_REPORT_COUNTS_SCHEMA = layout(metric=TEXT, column_name=TEXT, total=LONG)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extract:
    """Materialized rows in output order, with the metrics observed while computing them.

    Materializing before writing ensures that a source failure leaves the previous output in place,
    and that the report and the CSV describe the same rows.
    """

    rows: DataFrame
    generated: bool
    num_rows: int
    null_counts: dict[str, int]
    negative_charges: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        sort_fn: Callable[[DataFrame], DataFrame] | None = None,
        *,
        generated: bool = False,
    ) -> Extract:
        """Materialize ``df`` and sort it with ``sort_fn``, or keep its order if none is given."""
        has_charges = "amount_charged" in df.columns
        observed_df, observation = observe_metrics(
            df,
            rows=count("*"),
            nulls=array(*(count_if(is_missing(field)) for field in df.schema)),
            negatives=count_if(
                col("amount_charged") < 0 if has_charges else lit(False)
            ),
        )
        materialized = (
            sort_fn(materialize(observed_df)) if sort_fn else checkpoint(observed_df)
        )
        metrics = observation.get
        null_counts = dict(zip(df.columns, metrics["nulls"], strict=True))
        return cls(
            materialized, generated, metrics["rows"], null_counts, metrics["negatives"]
        )

    def save(self, path: str, *, single_file: bool = False) -> int:
        """Save the rows as CSV and return the bytes written. An empty extract writes nothing."""
        if not self.num_rows:
            log.error("The extract has no rows; %s was left as it was", path)
            return 0
        write_csv(self.rows, path, single_file=single_file)
        size_bytes = files.size_in_bytes(self.rows.sparkSession, path)
        log.info(
            "Saved %d rows (%.1f KB) to %s", self.num_rows, size_bytes / 1024, path
        )
        return size_bytes

    def report(self, saved_bytes: int) -> DataFrame:
        """Report the row and column counts, plus any missing values and negative charges."""
        counts = [
            ("rows", None, self.num_rows),
            ("columns", None, len(self.rows.columns)),
        ]
        counts += [
            ("nulls", name, nulls) for name, nulls in self.null_counts.items() if nulls
        ]
        if self.negative_charges:
            counts.append(("negative", "amount_charged", self.negative_charges))
        pct = percent_half_even(col("total"), lit(self.num_rows))
        return create_literal_df(
            self.rows.sparkSession, counts, _REPORT_COUNTS_SCHEMA
        ).withColumns(
            {
                "pct": when(col("metric") == "nulls", pct),
                "size_kb": lit(round(saved_bytes / 1024, 1)),
            }
        )


def compute_extract(
    source: Source,
    run_date: date | None = None,
    *,
    sql_file: str | None = None,
    fallback: bool = False,
    audit: AuditLog | None = None,
) -> Extract:
    """Compute the patient extract, or run the query in ``sql_file`` and preserve its row order.

    ``sql_file`` is the name of a stored SQL file or an absolute path. It is reloaded on every call,
    and may use ``{industry}`` and ``:run_date``.

    With ``fallback``, a source that is unreachable, fails or has no patients yields synthetic rows
    in the flat schema, flagged as ``generated``. It is off by default, because synthetic data would
    then overwrite the last real extract. A missing JDBC jar or SQL file always raises.
    """
    spark = source.spark
    audit = audit or AuditLog(source.spark)
    try:
        with audit.attempt(sql_file or "patient_billing_extract") as attempt:
            if sql_file:
                runner = SqlRunner(spark, source)
                params = {"run_date": resolve_run_date(run_date)}
                extract = Extract.of(runner.query(runner.load(sql_file), params))
            else:
                df = extract_patients(spark, source, run_date=run_date, ordered=False)
                extract = Extract.of(df, largest_balance_first)
            attempt.delivered(extract.num_rows, len(extract.rows.columns))
    except Exception as error:
        if not fallback or isinstance(error, MissingJdbcLibrary | FileNotFoundError):
            raise
        reason = (
            "is unreachable"
            if isinstance(error, ConnectionError)
            else "could not be queried"
        )
    else:
        if extract.num_rows or not fallback:
            return extract
        reason = "has no patients"
    log.warning(
        "Schema %s %s; using generated rows instead of real ones", source.schema, reason
    )
    df = generate_flat_rows(spark, run_date=run_date)
    return Extract.of(
        df, lambda materialized: materialized.sort("patient_id"), generated=True
    )


def extract_save_report(
    spark: SparkSession,
    source: Location,
    *,
    schema: str | None = None,
    output: str | None = None,
    run_date: date | None = None,
    sql_file: str | None = None,
    fallback: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Save the patient extract as CSV in the output folder and return its report.

    The report has one row each for the row and column counts, and one per column with nulls;
    ``size_kb`` is the size written by this run. A rerun overwrites the CSV, unless the extract is
    empty. For ``sql_file`` and ``fallback``, see ``compute_extract``.
    """
    tables = open_source(spark, source, schema)
    extract = compute_extract(tables, run_date, sql_file=sql_file, fallback=fallback)
    folder = output or new_output_path(spark, "extract")
    return extract.report(
        extract.save(f"{folder}/{EXTRACT_NAME}", single_file=single_file)
    )


def extract_from_sql_file(
    spark: SparkSession,
    source: Location,
    *,
    sql_files: str | Sequence[str] = ("standard.sql", "debtors.sql"),
    schema: str | None = None,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Save the extracts defined by editable SQL files, and return the rows read back from CSV.

    Each file produces ``<name>.csv`` and ``<name>-report.csv`` in the output folder, plus an audit
    row. The results are unioned and labelled with ``extract_name``, with nulls for missing columns.
    A file that is missing, fails or selects nothing keeps its previous output and adds no rows.
    """
    tables = open_source(spark, source, schema)
    folder = output or new_output_path(spark, "extract")
    audit = AuditLog(spark, f"{folder}/{AUDIT_FOLDER}")
    results = [create_literal_df(spark, [], layout(extract_name=TEXT))]
    for sql_file in [sql_files] if isinstance(sql_files, str) else sql_files:
        name = PurePath(sql_file).stem
        try:
            extract = compute_extract(tables, run_date, sql_file=sql_file, audit=audit)
        except MissingJdbcLibrary:
            raise
        except Exception:
            log.warning("Going on without the extract %s", name)
            continue
        extract_df = extract.rows
        if saved_bytes := extract.save(f"{folder}/{name}.csv"):
            write_csv(
                extract.report(saved_bytes),
                f"{folder}/{name}-report.csv",
                single_file=True,
            )
            extract_df = read_csv(spark, f"{folder}/{name}.csv", extract.rows.schema)
        results.append(extract_df.withColumn("extract_name", lit(name)))
    return union_by_name(results, any_columns=True)
