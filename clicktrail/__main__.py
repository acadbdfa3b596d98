"""Convert an export, report on converted text, or run one job over a folder of click tables.

    python -m clicktrail convert EXPORT --output FOLDER [--on-bad fail]
    python -m clicktrail report CONVERTED --output FOLDER [--n 25]
    python -m clicktrail export-reports EXPORT --output FOLDER [--n 25] [--on-bad fail]
    python -m clicktrail JOB DATA_DIR [--output PATH] [--mode MODE]

``convert`` turns JSON Lines text into tab-separated text, and ``report`` writes
the four text reports on such text. ``export-reports`` does both: the text is
kept in ``FOLDER/converted`` and the reports are in ``FOLDER/reports``. Existing
folders are refused unless ``--mode overwrite`` is given. For every other job, the first rows are
shown without ``--output``; with it the result is written as Parquet. The
session comes from ``spark-submit`` (or a local default), so cluster settings
such as ``spark.checkpoint.dir`` are taken from there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clicktrail import jobs
from clicktrail.plans import convert

# Commands on text files, which write folders of text.
FILE_COMMANDS = ("convert", "report", "export-reports")


def available_jobs() -> dict:
    """Public jobs of :mod:`clicktrail.jobs`: functions of (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"] and name not in (
            "click_log",
            "export_lines",
            "converted_lines",
        ):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    choices = available_jobs()
    parser = argparse.ArgumentParser(prog="clicktrail", description="Run a clickstream job.")
    parser.add_argument("job", choices=[*FILE_COMMANDS, *sorted(choices)])
    parser.add_argument(
        "source",
        help="text to convert or report on, or a folder with click_log.parquet, export_lines.parquet, converted_lines.parquet",
    )
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --output")
    parser.add_argument("--n", type=int, default=10, help="ranks kept in the lists of users and videos")
    parser.add_argument("--on-bad", choices=["drop", "fail"], default="drop", help="what conversion does with bad lines")
    args = parser.parse_args(argv)
    if args.job in FILE_COMMANDS and not args.output:
        parser.error(f"{args.job} needs --output")
    spark = SparkSession.builder.appName(f"clicktrail-{args.job}").getOrCreate()
    if args.job == "convert":
        convert.convert_json_to_tsv(spark, args.source, args.output, args.on_bad, args.mode)
        return
    if args.job == "report":
        convert.all_reports(spark, args.source, args.output, args.n, args.mode)
        return
    if args.job == "export-reports":
        convert.export_to_reports(spark, args.source, args.output, args.n, args.on_bad, args.mode)
        return
    result = choices[args.job](spark, args.source)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
