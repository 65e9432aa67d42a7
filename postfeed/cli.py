"""Command-line interface: ``postfeed JOB SOURCE [options]``. Job parameters become options."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException

from postfeed.jobs import Job, all_jobs, get_job_options
from postfeed.session import build_session
from postfeed.sources.scratch import write_table
from postfeed.streaming.runner import console

_SOURCE_HELP = (
    "a data folder or one Parquet table; jobs on the live feed also take lines:FOLDER"
)
_OPTION_HELP = {
    "output": "folder for the job's tables; a stream started again on it resumes",
    "store": "folder of the bookmark store; a new one starts from the source's bookmarks",
    "model": "folder of the model; it is trained only if the folder holds none",
    "saved": "where the saved counts are, if not in the source",
    "start_from": "saved counts to go on from, as archive_counts writes them to NAME.parquet",
    "watchlist": "where the watched nicknames are, if not in the source",
    "live": "keep running, with a batch every 3 seconds",
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all forum jobs."""
    parser = argparse.ArgumentParser(
        prog="postfeed", description="Analyse a feed of forum posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help=_SOURCE_HELP)
        for option in get_job_options(job).values():
            _add_option(subparser, option)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="rows to print"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    match option.default:
        case bool():
            kwargs = {"action": "store_true"}
        case tuple():
            kwargs = {"nargs": "+"}
        case None:
            kwargs = {}
        case value:
            kwargs = {"type": type(value)}
    flag = "--" + option.name.replace("_", "-")
    help_text = _OPTION_HELP.get(option.name, "default: %(default)s")
    parser.add_argument(flag, default=option.default, help=help_text, **kwargs)


@contextmanager
def _enable_batch_printing() -> Iterator[None]:
    """Temporarily log the output of each streaming micro-batch to stdout."""
    handler = logging.StreamHandler(sys.stdout)
    previous_level = console.level
    console.addHandler(handler)
    console.setLevel(logging.INFO)
    try:
        yield
    finally:
        console.removeHandler(handler)
        console.setLevel(previous_level)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    spark = build_session()
    if options.get("live"):
        # Streams can resume after being stopped at any point, so Ctrl-C can just kill the process.
        signal.signal(signal.SIGINT, signal.SIG_DFL)
    try:
        with _enable_batch_printing():
            result_df = job(spark, **options)
        if save_path:
            result_df = write_table(result_df, save_path)
    except (AnalysisException, ValueError) as error:
        sys.exit(f"postfeed: {error}")
    if num_rows:
        result_df.show(num_rows, truncate=100)
