"""Command-line entry point: run one named job over a folder of landing tables.

    python -m linetally.plans.launcher JOB TABLES [--output DIR] [--output2 DIR]
        [-D name=value ...] [--raw TABLE=PATH ...] [--master URL] [--show N]

``--raw script_lines=/data/scenes`` first turns a file or folder of raw text files into
that landing table (line numbers and landing times included) inside ``TABLES``, so jobs
can run straight on delivered files.

``JOB`` may be ``all`` to run every publishing job into subfolders of ``--output``.
``-D`` options become keyword arguments of the job, for example ``-D mode=errorifexists``
(refuse an existing output folder) or ``-D more_than=30`` (answer threshold). Numbers are
passed as integers, but options that are text by default, such as the separator of
key-value lines (``-D sep=;``), stay text. ``--output2`` is the second folder of the chained exam job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.plans import discussions, exams, history, landing, posts, prices, search, vocabulary, words
from linetally.session import build_session, new_output_folder
from linetally.sources.landing import LANDING_TABLES
from linetally.sources.lines import stage_text_files

# The jobs that publish sorted text output, in the order a nightly run takes them.
PUBLISHING_JOBS = (
    "long_word_count_job", "vowel_count_job", "long_word_count_posts",
    "unanswered_strict_job", "unanswered_lenient_job", "heavily_answered_strict_job",
    "heavily_answered_lenient_job", "questions_per_month_job", "phrase_count_job",
    "price_mean_delimited_job", "price_mean_keyvalue_job", "price_truncated_mean_job",
    "subject_mean_job", "subject_school_mean_job", "best_school_from_means_job",
    "exam_scores_chained_job",
)


def job_table() -> dict:
    """Every job the launcher can run, by name."""
    table = {}
    for module in (words, posts, discussions, history, search, vocabulary, prices, exams, landing):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                table[name] = fn
    return table


def run_jobs(spark: SparkSession, tables: str, names: tuple[str, ...] = PUBLISHING_JOBS,
             output_root: str | None = None) -> DataFrame:
    """Run several jobs over the same landing tables, each into its own output folder.

    Returns one row per job: ``job``, ``output`` (its folder) and ``n_rows`` (result rows).
    Jobs run one after another; each is a distributed Spark job of its own, and only the
    per-job summary (one row per job) comes back to the Spark driver.
    """
    jobs = job_table()
    root = output_root or new_output_folder(spark, "jobs")
    summary = []
    for name in names:
        fn = jobs[name]
        params = inspect.signature(fn).parameters
        out = f"{root}/{name}"
        kwargs = {"output": out} if "output" in params else {"means_output": f"{out}/means",
                                                            "best_output": f"{out}/best"}
        summary.append((name, out, fn(spark, tables, **kwargs).count()))
    return spark.createDataFrame(summary, "job string, output string, n_rows bigint")


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    jobs = job_table()
    parser = argparse.ArgumentParser(prog="linetally", description="Run a named job over landing tables.")
    parser.add_argument("job", choices=sorted(jobs) + ["all"])
    parser.add_argument("tables", help="folder holding <table>.parquet landing tables")
    parser.add_argument("--output", help="output folder (a new one under the shared root when omitted)")
    parser.add_argument("--output2", help="second output folder of jobs that write two")
    parser.add_argument("-D", dest="options", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--raw", action="append", default=[], metavar="TABLE=PATH",
                        help="stage raw text files as a landing table in TABLES first")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    args = parser.parse_args(argv)

    spark = build_session(f"linetally-{args.job}", master=args.master)
    for raw in args.raw:
        table, _, path = raw.partition("=")
        if table not in LANDING_TABLES:
            parser.error(f"unknown landing table {table}")
        stage_text_files(spark, path, args.tables, table)
    if args.job == "all":
        run_jobs(spark, args.tables, output_root=args.output).show(len(PUBLISHING_JOBS), truncate=False)
        return 0
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for option in args.options:
        name, _, value = option.partition("=")
        if name not in params:
            parser.error(f"{args.job} has no option {name}")
        kwargs[name] = value if isinstance(params[name].default, str) else _value(value)
    outputs = [p for p in params if p in ("output", "means_output")]
    if args.output and outputs:
        kwargs[outputs[0]] = args.output
    if args.output2 and "best_output" in params:
        kwargs["best_output"] = args.output2

    result = fn(spark, args.tables, **kwargs)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
