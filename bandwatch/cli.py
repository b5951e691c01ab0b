"""Threshold alerts and reports for building sensors.

Topics are on the Kafka broker that the KAFKA_* environment variables name, unless --source or
--target names a folder of records.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from bandwatch import commands, plans
from bandwatch.operators.windows import ALERT_WINDOWS, LATENESS_SECONDS
from bandwatch.streaming.runner import BACKLOG_TRIGGER, LIVE_TRIGGER, REFRESH_TRIGGER
from bandwatch.topics import ROUTES

_OPTIONS = {
    "site": {"help": "prefix of the topic names"},
    "rules": {"help": "CSV rule file"},
    "reload": {
        "action": "store_true",
        "help": "follow edits of the rule file without a restart",
    },
    "checkpoint": {
        "help": "folder for offsets and state; a new one starts from the beginning"
    },
    "source": {"help": "folder of records to read instead of the broker"},
    "read-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "option of the source, e.g. maxOffsetsPerTrigger or maxBytesPerTrigger",
    },
    "target": {"help": "folder of records to write instead of the broker"},
    "readings": {"help": "Parquet file or folder of typed readings"},
    "sensors": {"help": "Parquet file or folder of the device register"},
    "table": {"help": "folder of the table"},
    "clean": {"help": "folder of the table of accepted readings"},
    "data": {"help": "dataset folder"},
    "output": {
        "help": "new folder for the result; without it, the first rows are printed"
    },
    "routes": {
        "nargs": "+",
        "choices": ROUTES,
        "default": ROUTES,
        "help": "alert topics to feed",
    },
    "window": {
        "type": int,
        "default": ALERT_WINDOWS.length,
        "help": "window length in seconds",
    },
    "slide": {
        "type": int,
        "default": ALERT_WINDOWS.slide,
        "help": "seconds between windows",
    },
    "lateness": {
        "type": int,
        "default": LATENESS_SECONDS,
        "help": "seconds a window stays open",
    },
    "max-lead": {
        "type": int,
        "help": "ignore readings dated more seconds ahead of their arrival",
    },
    "trigger": {
        "default": LIVE_TRIGGER,
        "help": f"time between batches, or '{BACKLOG_TRIGGER}' to drain and stop",
    },
    "since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first UTC date to copy",
    },
    "dates": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "UTC dates to rebuild; without them, every date on which a window starts",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bandwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable[[argparse.Namespace], None],
        required: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in (*required, *optional):
            command.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        command.set_defaults(action=action)
        return command

    tuning = ["routes", "window", "slide", "lateness", "max-lead"]
    source = ["source", "read-option"]
    into_table = ["site", "table", "checkpoint"]
    streamed = [*source, "trigger"]

    add(
        commands.alerts,
        ["site", "rules", "checkpoint"],
        [*streamed, "target", "reload", *tuning],
    )
    add(commands.vetted_alerts, [*into_table, "rules"], [*streamed, "target", *tuning])
    add(commands.preview, ["site", "rules"], [*source, *tuning])
    add(commands.publish, ["site", "readings"], ["target", "checkpoint", "trigger"])
    add(commands.listen, ["table", "checkpoint"], ["site", *streamed])
    watch = add(commands.watch, ["site"], streamed)
    watch.add_argument("view", choices=["readings", "means", "alerts"])
    watch.set_defaults(trigger=REFRESH_TRIGGER)

    add(commands.archive, into_table, streamed)
    add(commands.compact, ["source", "target"], ["since"])
    add(commands.quarantine, [*into_table, "clean"], streamed)
    add(commands.building_alerts, [*into_table, "sensors", "rules"], streamed)
    add(commands.silence, [*into_table, "sensors"], streamed)
    keep = add(commands.keep, into_table, streamed)
    keep.add_argument(
        "kind", choices=[*commands.APPENDED_TABLES, *commands.MERGED_TABLES]
    )
    add(commands.export, ["table"], ["output"]).add_argument(
        "kind", choices=commands.MERGED_TABLES
    )
    add(commands.leftovers, ["table"])
    add(commands.repair, ["site", "table"], [*source, "dates", "output"])
    add(commands.backfill, ["readings", "rules", "table"], ["dates"])

    add(commands.plans)
    run = add(commands.run, ["data"], ["output"])
    run.add_argument("plan", choices=plans.discover_plans(), metavar="plan")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bandwatch").setLevel(logging.INFO)
    args.action(args)
