"""CLI argument definitions, keyed by the name of the corresponding command parameter."""

from __future__ import annotations

import argparse
from datetime import UTC, datetime, timedelta
from typing import Any

from hazeline.analyses.reports import STANDARD_REPORTS
from hazeline.functions.calendar import WEEK_RULES, WEEKDAYS, WeekRule
from hazeline.operators.filters import TimeRange
from hazeline.plans.catalog import get_all_queries
from hazeline.streaming.catalog import STREAMS

REPORTS = {report.name.removesuffix("_report"): report for report in STANDARD_REPORTS}


def time_range(text: str) -> TimeRange:
    """Parse START/END as two ISO dates or timestamps, assuming UTC unless an offset is given."""
    epoch = datetime.fromtimestamp(0, UTC)
    timestamps = (datetime.fromisoformat(part) for part in text.split("/"))
    start_ms, end_ms = (
        (ts.replace(tzinfo=ts.tzinfo or UTC) - epoch) // timedelta(milliseconds=1)
        for ts in timestamps
    )
    return TimeRange(start_ms, end_ms)


def week_rule(text: str) -> WeekRule:
    """Parse a standard rule name, or FIRST_DAY,MIN_DAYS with an optional ',calendar' to use the calendar year."""
    if text in WEEK_RULES:
        return WEEK_RULES[text]
    first_day, min_days = text.removesuffix(",calendar").split(",")
    return WeekRule(
        WEEKDAYS.index(first_day.upper()) + 1, int(min_days), text.endswith(",calendar")
    )


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not above 0")
    return int(text)


def setting(text: str) -> tuple[str, str]:
    """Parse KEY=VALUE."""
    key, value = text.split("=", 1)
    return key, value


ARGUMENTS: dict[str, dict[str, Any]] = {
    "report": {"choices": REPORTS},
    "query": {
        "choices": get_all_queries(),
        "metavar": "query",
        "help": "a name printed by the command 'queries'",
    },
    "stream": {"choices": STREAMS},
    "exports": {"nargs": "+", "help": "JSON export files, or folders of them"},
    "inputs": {
        "nargs": "+",
        "help": "text files, folders of them, or the output folder of 'ingest'",
    },
    "readings": {"help": "a Parquet table of (county, aqi, epoch_ms)"},
    "messages": {"help": "a Parquet table of feed messages"},
    "deliveries": {"help": "a Parquet table of export deliveries"},
    "arrivals": {"help": "the folder into which the stream's files arrive"},
    "tables": {"help": "the folder that holds the input tables as NAME.parquet"},
    "output": {"help": "the job's output folder"},
    "result": {
        "help": "the name of one of its results, such as report, readings or quarantine"
    },
    "bundled": {
        "action": "store_true",
        "help": "the files hold one export on each line",
    },
    "strict": {
        "action": "store_true",
        "help": "fail if any input has to be quarantined",
    },
    "replace": {"action": "store_true", "help": "accept an output folder that exists"},
    "compact": {
        "action": "store_true",
        "help": "afterwards, write the merged rows out so that reads are cheaper",
    },
    "k": {"type": positive, "help": "the length of a ranking"},
    "period": {
        "type": time_range,
        "metavar": "START/END",
        "help": "like 2019-01-01/2020-01-01; END is left out",
    },
    "counties": {
        "type": lambda text: tuple(text.split(",")),
        "help": "county codes joined by commas",
    },
    "rule": {
        "type": week_rule,
        "help": (
            "how dates get a year and a week number: calendar (the default), sunday, iso, or a week's first day "
            "and the least days in week 1, like monday,4; add ',calendar' to pair weeks with the date's own year"
        ),
    },
    "every": {
        "help": "keep running at an interval such as '1 minute', instead of stopping once caught up"
    },
    "files_per_batch": {
        "type": positive,
        "help": "the most files to take into one batch",
    },
}
