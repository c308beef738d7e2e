"""Run a job, report or stream on a lake. Any error ends the process with a non-zero status."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from tracklake.commands import JOBS, REPORTS, STREAMS, CommandContext
from tracklake.lake import Lake
from tracklake.session import session_builder

COMMAND_GROUPS = {
    "job": ("change the lake", JOBS),
    "report": ("read the lake", REPORTS),
    "stream": ("keep a table current", STREAMS),
}
GROUP_OPTION = {
    "job": ("--name", "keep NAME_bronze.playlists and NAME_silver.tracks registered"),
    "report": ("--output", "a new folder for all rows (default: show the first)"),
    "stream": ("--interval", "such as '5 minutes' (default: catch up, then stop)"),
}
FILE_SIZE_OPTION = (
    "--target-bytes",
    {"type": int, "help": "the size of a full file (default: 128 MiB)"},
)
COMMAND_OPTION = {
    "compact-bronze": FILE_SIZE_OPTION,
    "compact-silver": FILE_SIZE_OPTION,
    "erase-accounts": (
        "--accounts",
        {"nargs": "+", "help": "the ids of the accounts to erase"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--lake", required=True, help="the lake's root folder")
    common_parser.add_argument(
        "--input", help="the Parquet folder of runs, batches or legacy documents"
    )
    common_parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="an ISO time with its offset, such as 2024-03-01T03:00Z (default: now)",
    )
    parser = argparse.ArgumentParser(prog="tracklake", description=__doc__)
    parser.set_defaults(name=None, output=None, interval=None)
    parser.set_defaults(accounts=(), target_bytes=CommandContext.target_bytes)
    group_subparsers = parser.add_subparsers(dest="kind", required=True)
    for group, (group_help, commands) in COMMAND_GROUPS.items():
        group_parser = group_subparsers.add_parser(group, help=group_help)
        subparsers = group_parser.add_subparsers(
            dest="choice", metavar="COMMAND", required=True
        )
        option, option_help = GROUP_OPTION[group]
        for name, command in commands.items():
            command_parser = subparsers.add_parser(
                name, parents=[common_parser], help=command.summary
            )
            command_parser.description = command.function.__doc__
            command_parser.add_argument(option, help=option_help)
            if name in COMMAND_OPTION:
                flag, kwargs = COMMAND_OPTION[name]
                command_parser.add_argument(flag, default=argparse.SUPPRESS, **kwargs)
            command_parser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tracklake").setLevel(logging.INFO)
    spark = session_builder(f"tracklake {args.kind} {args.choice}").getOrCreate()
    lake = Lake(spark, args.lake, args.name)
    optional_args = args.input, args.interval, args.accounts, args.target_bytes
    ctx = CommandContext(args.choice, lake, args.run_time, *optional_args)

    result = args.command(ctx)
    if args.kind == "job":
        lake.sync_catalog()
    elif args.kind == "stream":
        result.awaitTermination()
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(f"{text} needs an offset, such as Z or -03:00")
    return timestamp
