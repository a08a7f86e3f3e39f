"""Daily pipeline that runs the five standard reports, then the extract, with a shared audit log."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans.extracts.delivery import EXTRACT_NAME, compute_extract
from wardledger.plans.reports.standard import STANDARD_REPORTS
from wardledger.sources.csv_files import write_csv
from wardledger.sources.tables import Location, SharedSource, Source, open_source
from wardledger.sources.workspace import new_output_path
from wardledger.sql.audit import AUDIT_FOLDER, AuditLog

REPORTS_FOLDER = "reports"
EXTRACT_REPORT_NAME = "extract-report.csv"

log = logging.getLogger(__name__)


def full_run(
    spark: SparkSession,
    source: Location,
    *,
    schema: str | None = None,
    output: str | None = None,
    run_date: date | None = None,
    sql_file: str | None = None,
    skip_reports: bool = False,
    fallback: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write the standard reports, the extract and its report, and return this run's audit trail.

    All results are saved in the output folder, and each run appends to the audit table there. Report
    failures are audited without stopping the run. Failures to compute or save the extract are
    audited and re-raised. Billing is read and aggregated once, by the first step that needs it.
    """
    tables = SharedSource(open_source(spark, source, schema))
    output_dir = output or new_output_path(spark, "run")
    audit = AuditLog(spark, f"{output_dir}/{AUDIT_FOLDER}")
    if not skip_reports:
        _write_reports(tables, f"{output_dir}/{REPORTS_FOLDER}", audit)

    extract = compute_extract(
        tables, run_date, sql_file=sql_file, fallback=fallback, audit=audit
    )
    with audit.attempt("save_extract", failures_only=True):
        bytes_written = extract.save(
            f"{output_dir}/{EXTRACT_NAME}", single_file=single_file
        )
        write_csv(
            extract.report(bytes_written),
            f"{output_dir}/{EXTRACT_REPORT_NAME}",
            single_file=True,
        )
    return audit.this_run().selectExpr(
        "seq AS step",
        "sql_preview AS job",
        "num_rows AS rows",
        "num_cols AS cols",
        "status",
        "duration_ms",
    )


def _write_reports(tables: Source, output_dir: str, audit: AuditLog) -> None:
    for report in STANDARD_REPORTS:
        name = report.__name__
        try:
            with audit.attempt(name) as attempt:
                report_df = report(tables.spark, tables)
                attempt.delivered(
                    write_csv(report_df, f"{output_dir}/{name}.csv"),
                    len(report_df.columns),
                )
        except Exception:
            log.warning("Going on without the report %s", name)
