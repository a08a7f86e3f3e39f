"""The command line: ``python -m wardledger --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from wardledger.jobs import all_jobs, get_job_summary
from wardledger.plans.extracts.run import EXTRACT_REPORT_NAME, full_run
from wardledger.session import start_session
from wardledger.settings import DEFAULT_SEED, Settings
from wardledger.sources.csv_files import read_csv, write_csv
from wardledger.sources.tables import Source, open_source
from wardledger.sql.audit import describe_error
from wardledger.sql.runner import SqlRunner
from wardledger.synthetic.generator import DEFAULT_ROWS, generate_flat_rows

_NAME_VALUE_ARG_OPTIONS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}

log = logging.getLogger(__package__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the exit code is 0 on success, 1 on failure and 2 on wrong usage."""
    options = _build_parser(Settings.from_environment()).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except Exception as error:
        log.error("Failed: %s", describe_error(error))
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    """Deliver the standard reports and the patient extract, and print what was delivered."""
    source = _open_source(options)
    trail = full_run(
        source.spark,
        source,
        output=options.output,
        run_date=options.run_date,
        sql_file=options.sql_file,
        skip_reports=options.skip_reports,
        fallback=options.fallback,
        single_file=options.single_file,
    )
    trail.show(truncate=False)
    report = read_csv(
        source.spark, f"{options.output}/{EXTRACT_REPORT_NAME}", infer_types=False
    )
    report.fillna("").show(report.count(), truncate=False)


def _job(options: argparse.Namespace) -> None:
    """Run one job by name."""
    job = all_jobs()[options.name]
    given = {
        name: value
        for name in ("output", "run_date")
        if (value := getattr(options, name))
    }
    given |= {name: _parse_option_value(text) for name, text in options.set}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.name} has no option {', '.join(sorted(unknown))}")
    source = _open_source(options)
    _show_or_save(job(source.spark, source, **given), options)


def _sql(options: argparse.Namespace) -> None:
    """Run SQL text or a SQL file over the source tables."""
    text = (
        options.file.read_text(encoding="utf-8-sig") if options.file else options.text
    )
    source = _open_source(options)
    runner = SqlRunner(source.spark, source, audit_folder=options.audit)
    run = runner.run_in_database if options.in_database else runner.run
    _show_or_save(run(text, dict(options.param)), options)


def _generate(options: argparse.Namespace) -> None:
    """Generate dirty test rows in the flat layout."""
    spark = start_session()
    rows = generate_flat_rows(
        spark, options.rows, seed=options.seed, run_date=options.run_date
    )
    _show_or_save(rows, options)


def _list(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30}{get_job_summary(job)}")


def _parse_option_value(text: str) -> object:
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return parse(text)
    return text


def _open_source(options: argparse.Namespace) -> Source:
    if not options.source:
        log.warning("There is no source: give --source or set DB_URL")
    return open_source(start_session(), options.source or {}, options.schema)


def _show_or_save(rows: DataFrame, options: argparse.Namespace) -> None:
    if not options.save:
        rows.show(options.show)
    elif options.save.endswith(".csv"):
        write_csv(rows, options.save)
    else:
        rows.write.parquet(options.save)


def _build_parser(settings: Settings) -> argparse.ArgumentParser:
    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--source",
        default=settings.database_url,
        help="a folder of Parquet tables, a database URL or 'catalog:' (default: $DB_URL)",
    )
    reading.add_argument(
        "--schema", default=settings.schema, help="default: $INDUSTRY or healthcare"
    )
    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument("--run-date", type=date.fromisoformat, metavar="YYYY-MM-DD")
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--save", metavar="PATH", help="as CSV if PATH ends in .csv, else as Parquet"
    )
    result.add_argument(
        "--show", type=int, default=20, help="rows to print if nothing is saved"
    )

    parser = argparse.ArgumentParser(prog="wardledger")
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        about = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=about, description=about
        )
        added.set_defaults(command=command)
        return added

    run = add(_run, reading, dated)
    run.add_argument(
        "--output", required=True, help="the folder for all that is delivered"
    )
    run.add_argument(
        "--sql-file", type=os.path.abspath, help="a file that defines the extract"
    )
    run.add_argument(
        "--skip-reports", action="store_true", help="deliver only the extract"
    )
    run.add_argument(
        "--fallback", action="store_true", help="use generated rows if the source fails"
    )
    run.add_argument(
        "--single-file", action="store_true", help="save the extract as one file"
    )

    job = add(_job, reading, dated, result)
    job.add_argument(
        "name", choices=all_jobs(), metavar="NAME", help="see the command 'list'"
    )
    job.add_argument(
        "--output", help="the folder for the tables and files that the job keeps"
    )
    job.add_argument(
        "--set",
        **_NAME_VALUE_ARG_OPTIONS,
        help="another option of the job, as JSON, a date or text",
    )

    sql = add(_sql, reading, result)
    statements = sql.add_mutually_exclusive_group(required=True)
    statements.add_argument("text", nargs="?")
    statements.add_argument("--file", type=Path)
    sql.add_argument(
        "--param", **_NAME_VALUE_ARG_OPTIONS, help="bind the marker :NAME to a text"
    )
    sql.add_argument(
        "--in-database", action="store_true", help="let the database evaluate it"
    )
    sql.add_argument("--audit", metavar="FOLDER", help="the audit table to append to")

    generate = add(_generate, dated, result)
    generate.add_argument("--rows", type=int, default=DEFAULT_ROWS)
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)

    add(_list)
    return parser
