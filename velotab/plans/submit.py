"""Run a whole job on delivered files: ``spark-submit --py-files velotab.zip velotab/plans/submit.py JOB ...``.

Jobs on UTF-8 CSV deliveries: ``yearly-report``, ``comparison-report``,
``land-year``, ``save-months``, ``declare-table``. On CP949 deliveries:
``validate-legacy``, ``convert-legacy``, ``ingest-legacy``. On both:
``legacy-comparison``. ``--input`` is a path pattern such as
``/store/landing/*/*/*.csv`` and ``--store-root`` the folder that paths in
``source_file`` are relative to.

Jobs on a whole folder of files (``--folder``): ``inspect-delivery``,
``prepare-year``, ``extract-sample``. ``merge-months`` reads what ``save-months`` saved.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from velotab.operators import quality
from velotab.plans import ingest_jobs, reports
from velotab.sources import landing, legacy
from velotab.sources.catalog import register_trip_table
from velotab.sources.delivered_files import full_path, read_delivered_folder
from velotab.sources.deliveries import scan_trip_csv
from velotab.sources.results import write_result_csv


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="velotab")
    sub = p.add_subparsers(dest="job", required=True)

    def command(name: str, *options: tuple[str, dict]) -> None:
        q = sub.add_parser(name)
        for flag, kwargs in options:
            q.add_argument(flag, **kwargs)

    required, year = {"required": True}, ("--year", {"type": int, "required": True})
    expected = ("--expected-total", {"type": int, "default": None})

    def job(name: str, *extra: tuple[str, dict]) -> None:
        command(name, ("--input", required), ("--store-root", {"default": None}), year, *extra)

    job("yearly-report", ("--output", {"required": True}))
    job(
        "comparison-report",
        ("--base", {"type": int, "required": True}),
        ("--output", {"required": True}),
        ("--saved", {"default": None}),
        expected,
    )
    job("legacy-comparison", ("--legacy-input", required), ("--base", {"type": int, "default": 2017}), ("--output", required), expected)
    job("save-months", ("--saved", required))
    command("merge-months", ("--saved", required), year, ("--output", required), expected)
    command("declare-table", ("--input", required), ("--table", required))
    command("inspect-delivery", ("--folder", required), ("--findings", required))
    command("prepare-year", ("--folder", required), year, ("--output", required), ("--findings", {"default": None}))
    command("extract-sample", ("--folder", required), ("--output", required), ("--rows", {"type": int, "default": 999}))
    job("land-year", ("--landing", {"required": True}))
    job("validate-legacy", ("--sample-rows", {"type": int, "default": 1000}), ("--all-rows", {"action": "store_true"}), ("--findings", {"default": None}))
    job("convert-legacy", ("--output", {"required": True}))
    job("ingest-legacy", ("--landing", {"required": True}), ("--quarantine", {"required": True}))
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"velotab {args.job}").getOrCreate()
    if hasattr(args, "folder"):
        _run_on_folder(spark, args)
    elif args.job == "merge-months":
        reports.merge_saved_months(spark, args.saved, args.year, args.output, args.expected_total)
    elif args.job == "declare-table":
        register_trip_table(spark, args.table, args.input)
    elif args.job in ("validate-legacy", "convert-legacy", "ingest-legacy"):
        _run_on_legacy_lines(spark, args)
    else:
        _run_on_records(spark, args)


def _run_on_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "inspect-delivery":
        report = ingest_jobs.delivery_intake_report(spark, args.folder)
        write_result_csv(report, args.findings)
        ingest_jobs.require_sound_delivery(report)
        return
    files = read_delivered_folder(spark, args.folder).files
    if args.job == "prepare-year":
        ingest_jobs.prepare_year_files(files, args.year, args.output, args.findings)
    else:
        largest = quality.largest_file(files, prefix="").select("file_path")
        chosen = quality.detect_file_encoding(files.join(largest, "file_path", "left_semi")).collect()
        if not chosen:
            raise ingest_jobs.NoFileError("no non-empty CSV file to sample")
        folder = full_path(spark, args.folder)
        lines = legacy.read_legacy_lines(spark, f"{folder}/{chosen[0].file_path}", folder)
        ingest_jobs.extract_sample(lines, files, args.output, args.rows, chosen[0].encoding or "cp949")


def _run_on_records(spark: SparkSession, args: argparse.Namespace) -> None:
    records = scan_trip_csv(spark, args.input, args.store_root)
    if args.job == "yearly-report":
        reports.yearly_usage_report(spark, records, args.year, args.output)
    elif args.job == "comparison-report":
        reports.two_year_comparison_report(spark, records, args.base, args.year, args.output, args.saved, args.expected_total)
    elif args.job == "legacy-comparison":
        lines = legacy.read_legacy_lines(spark, args.legacy_input, args.store_root)
        reports.legacy_comparison_report(spark, lines, records, args.base, args.year, args.output, args.expected_total)
    elif args.job == "save-months":
        reports.save_monthly_results(spark, records, args.year, args.saved)
    else:
        landing.land_year(landing.accepted_year_records(records, args.year), args.landing, args.year)


def _run_on_legacy_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = legacy.read_legacy_lines(spark, args.input, args.store_root)
    if args.job == "validate-legacy":
        _, rows, files = ingest_jobs.run_year_delivery_validation(lines, args.year, None if args.all_rows else args.sample_rows, args.findings)
        print(f"{args.year}: {files} files, {rows} data rows, all valid")
    elif args.job == "convert-legacy":
        ingest_jobs.convert_year_encoding(lines, args.year, args.output)
        ingest_jobs.conversion_report(spark, f"{args.output.rstrip('/')}/{args.year}").show(truncate=False)
    else:
        ingest_jobs.ingest_legacy_year(lines, args.year, args.landing, args.quarantine)


if __name__ == "__main__":
    main(sys.argv[1:])
