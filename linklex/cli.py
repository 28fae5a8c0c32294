"""Command-line interface: ``python -m linklex COMMAND ...``. Exits 0 on success, 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import NoReturn

from pyspark.sql import SparkSession

from linklex.jobs import files, launcher
from linklex.plans import REPORTS
from linklex.scratch import scratch_scope
from linklex.session import get_session
from linklex.sources.tables import SCHEMAS, read_table, get_table_path, write_table
from linklex.streaming import LIVE_TABLES, read_feed


def launch(
    spark: SparkSession, letter: str, project: str, n: int = 5, quiet: bool = False
) -> None:
    """Run one of the six standard jobs on a project directory and print its output."""
    lines = launcher.launch(spark, letter, launcher.Project(project), n)
    if not quiet:
        for line in lines.toLocalIterator():
            print(line.text)


def report(
    spark: SparkSession,
    report_name: str,
    data_dir: str,
    output: str,
    parameter: Sequence[str] | None = None,
) -> None:
    """Run a report on a directory of tables and write its rows as Parquet to OUTPUT/result.

    Any additional output is written to OUTPUT/stored.
    """
    files.require_no_path_overlap(
        spark, output, *[get_table_path(data_dir, name) for name in SCHEMAS]
    )
    report_fn = REPORTS[report_name]
    report_params = inspect.signature(report_fn).parameters
    allowed_names = [
        name for name in report_params if name not in ("spark", "data_dir", "output")
    ]
    options = {"output": f"{output}/stored"} if "output" in report_params else {}
    for name, separator, value in (
        setting.partition("=") for setting in parameter or ()
    ):
        if name not in allowed_names or not separator:
            raise ValueError(
                f"{report_name} takes NAME=VALUE only for the names {allowed_names}"
            )
        options[name] = type(report_params[name].default)(value)
    write_table(report_fn(spark, data_dir, **options), f"{output}/result")


def follow(
    spark: SparkSession,
    live_table: str,
    data_dir: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Incrementally update a live table as files arrive in the table directories of DATA_DIR."""
    table_cls = LIVE_TABLES[live_table]
    files.require_no_path_overlap(
        spark, output, *[get_table_path(data_dir, name) for name in SCHEMAS]
    )
    stream_dfs = [
        read_feed(spark, get_table_path(data_dir, name), name)
        for name in table_cls.FEEDS
    ]
    static_dfs = [read_table(spark, data_dir, name) for name in table_cls.FIXED]
    table_cls(spark, output, interval).follow(*stream_dfs, *static_dfs).wait()


COMMANDS: Sequence[Callable[..., None]] = (
    files.word_count,
    files.title_count,
    files.top_titles,
    files.top_words_cased,
    files.top_title_statistics,
    files.sampled_top_words,
    files.orphan_pages,
    files.top_popular_links,
    files.popularity_league,
    files.top_saved_words,
    launch,
    report,
    follow,
)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


# argparse options for each command parameter. Parameters without a default are positional.
_PARAMETERS = {
    "source": {"help": "input file or folder"},
    "output": {"help": "output folder"},
    "stop_words": {
        "help": "file with one stop word per line (default: an English list)"
    },
    "delimiters": {
        "help": "file of the characters between words (default: punctuation)"
    },
    "league": {"help": "file with one page id per line"},
    "seed": {"help": "any text; the same seed draws the same lines"},
    "draws": {
        "type": _positive,
        "help": "number of lines to draw (default: %(default)s)",
    },
    "n": {"type": _positive, "help": "length of the top list (default: %(default)s)"},
    "strict": {"action": "store_true", "help": "fail on an invalid line"},
    "quiet": {
        "action": "store_true",
        "help": "only write the output, without printing it",
    },
    "parameter": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a parameter of the report, such as n=5; may be given several times",
    },
    "letter": {"choices": launcher.LETTERS},
    "project": {"help": "folder with titles, links and misc"},
    "report_name": {
        "choices": sorted(REPORTS),
        "metavar": "report",
        "help": "%(choices)s",
    },
    "live_table": {
        "choices": sorted(LIVE_TABLES),
        "metavar": "table",
        "help": "%(choices)s",
    },
    "data_dir": {"help": "folder of Parquet tables"},
    "interval": {"help": "run on with a batch this often, such as '1 minute'"},
}


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.exit(1, f"{self.format_usage()}{self.prog}: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(
        prog="linklex", description="Word frequencies and link popularity on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command_fn in COMMANDS:
        description = inspect.getdoc(command_fn)
        subparser = subparsers.add_parser(
            command_fn.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(function=command_fn)
        for name, parameter in list(inspect.signature(command_fn).parameters.items())[
            1:
        ]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **_PARAMETERS[name])
            else:
                flag = f"-{name}" if len(name) == 1 else f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **_PARAMETERS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    try:
        options = vars(_build_parser().parse_args(argv))
    except SystemExit as exc:
        return exc.code
    command_fn = options.pop("function")
    try:
        spark = get_session()
        with scratch_scope(spark):
            command_fn(spark, **options)
    except Exception as error:
        print(f"linklex: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
