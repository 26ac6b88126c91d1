"""Which commands there are, and the options that each takes."""

import argparse
import inspect
import os
from collections.abc import Callable
from datetime import date
from urllib.parse import urlsplit

from farelane.catalog import QUERIES
from farelane.cli import commands
from farelane.periods import as_utc
from farelane.settings import START_DATE, TAXI_TYPES


def location(text: str) -> str:
    """An address stays as it is. A plain path is made absolute, since tasks run in other folders."""
    return text if urlsplit(text).scheme else os.path.abspath(text)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


OPTIONS = {
    "--warehouse": {"type": location, "help": "root folder of the stored tables"},
    "--trips": {
        "type": location,
        "help": "folder or web address of the monthly trip files",
    },
    "--seeds": {
        "type": location,
        "help": "folder or web address of the three lookup CSV files",
    },
    "--zones": {"type": location, "help": "the revised zone lookup, as CSV"},
    "--profiles": {"type": location, "help": "folder of JSON-lines profile records"},
    "--landing": {"type": location, "help": "folder in which files land"},
    "--data": {
        "type": location,
        "help": "a warehouse, or a folder of <table>.parquet extracts",
    },
    "--start": {
        "type": as_utc,
        "help": f"first pickup time; full refreshes and backfills take {START_DATE:%F}",
    },
    "--end": {
        "type": as_utc,
        "help": "pickup time at which the window ends, not included",
    },
    "--since": {
        "type": as_utc,
        "help": "extraction time from which raw rows count as new",
    },
    "--extracted-from": {"type": as_utc, "help": "first extraction time to take back"},
    "--extracted-until": {
        "type": as_utc,
        "help": "extraction time at which to stop, not included",
    },
    "--months": {
        "type": month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "pickup months; all by default",
    },
    "--taxi-types": {
        "nargs": "+",
        "default": TAXI_TYPES,
        "help": f"by default {' and '.join(TAXI_TYPES)}",
    },
    "--name": {"help": "name under which progress is recorded; use it again to resume"},
    "--append": {
        "action": "store_true",
        "help": "add to the raw table instead of replacing it",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "also discard what is stored outside the window",
    },
    "--no-block": {
        "action": "store_false",
        "dest": "blocking",
        "help": "carry on after a failed check",
    },
    "--check-window-only": {
        "action": "store_true",
        "help": "run row checks on the window's days only",
    },
    "--tables": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "only these tables, such as reports.borough_report",
    },
    "--attach": {
        "nargs": 4,
        "action": "append",
        "metavar": ("TABLE", "NAME", "VALUE", "SQL"),
        "help": "a check of your own on a table: it is recorded, and blocks, like a declared one",
    },
    "--expect": {
        "nargs": 3,
        "action": "append",
        "metavar": ("NAME", "VALUE", "SQL"),
        "help": "a check of your own: the query must give this one value",
    },
    "--output": {
        "type": location,
        "help": "write the whole result to this new Parquet folder",
    },
    "--show": {
        "type": int,
        "default": 50,
        "help": "rows to print when there is no --output",
    },
}
WINDOW_OPTIONS = ("--start", "--end")
CHECK_OPTIONS = ("--no-block", "--check-window-only", "--attach")
OUTPUT_OPTIONS = ("--output", "--show")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelane", description="Taxi trip tables on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, needs: tuple[str, ...], takes: tuple[str, ...] = ()
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        subparser.set_defaults(command=command, blocking=True, check_window_only=False)
        for option in (*needs, *takes):
            subparser.add_argument(option, required=option in needs, **OPTIONS[option])
        return subparser

    rebuilding = ("--start", "--full-refresh", *CHECK_OPTIONS)
    add(
        commands.run,
        ("--warehouse", "--trips", "--end"),
        ("--seeds", "--taxi-types", "--append", *rebuilding),
    )
    add(
        commands.fetch,
        ("--trips", "--landing", *WINDOW_OPTIONS),
        ("--taxi-types", *OUTPUT_OPTIONS),
    )
    add(
        commands.ingest,
        ("--warehouse", "--trips", *WINDOW_OPTIONS),
        ("--taxi-types", "--append"),
    )
    add(
        commands.ingest_new,
        ("--warehouse", "--landing", *WINDOW_OPTIONS),
        ("--taxi-types",),
    )
    add(commands.seed, ("--warehouse", "--seeds"))
    add(commands.refresh, ("--warehouse", "--end"), ("--tables", *rebuilding))
    add(commands.report, ("--warehouse", "--end"), ("--tables", *rebuilding))
    add(
        commands.refresh_stale,
        ("--warehouse", *WINDOW_OPTIONS, "--since"),
        (*CHECK_OPTIONS, *OUTPUT_OPTIONS),
    )
    add(
        commands.backfill,
        ("--warehouse", "--name", "--end"),
        ("--start", *CHECK_OPTIONS),
    )
    add(commands.compact, ("--warehouse",), ("--months",))
    add(commands.retract, ("--warehouse", "--extracted-from", "--extracted-until"))
    add(commands.relabel, ("--warehouse", "--zones"))
    add(commands.quarantine, ("--warehouse", *WINDOW_OPTIONS))
    add(commands.players, ("--warehouse", "--profiles"), ("--no-block", "--attach"))
    add(commands.check, ("--warehouse",), ("--tables", "--attach", "--expect"))
    add(commands.counts, ("--warehouse",), OUTPUT_OPTIONS)
    add(commands.describe, ("--warehouse",), OUTPUT_OPTIONS)
    add(commands.sql, ("--warehouse",), OUTPUT_OPTIONS).add_argument(
        "text", help="a SELECT over tables such as staging.trips"
    )
    stream = add(commands.stream, ("--warehouse", "--landing"), WINDOW_OPTIONS)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--once", action="store_true", help="handle what has landed, then end"
    )
    query = add(commands.query, ("--data",), (*WINDOW_OPTIONS, *OUTPUT_OPTIONS))
    query.add_argument(
        "query", choices=QUERIES, metavar="NAME", help="one of the names below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(function)}" for name, function in QUERIES.items()
    )
    return parser
