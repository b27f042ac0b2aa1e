"""Command-line entry point: `python -m perdure <job> <folder>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from perdure.jobs.catalog import INBOX_JOBS, JOBS
from perdure.session import build_session


def _parse_timestamp(text: str) -> datetime:
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


_COMMANDS = JOBS | INBOX_JOBS
_SOURCES = {
    "data_dir": "the folder that holds <table>.parquet",
    "inbox": "the folder that receives journal files",
}
_OPTIONS = {
    "out_dir": {
        "help": "where the job keeps its tables; give the same folder again to resume"
    },
    "as_of": {
        "type": _parse_timestamp,
        "help": "the present, as an ISO time (default: now)",
    },
    "run_times": {
        "type": _parse_timestamp,
        "nargs": "+",
        "help": "the times at which to run and resume (default: now)",
    },
    "cuts": {
        "type": _parse_timestamp,
        "nargs": "+",
        "help": "the arrival times between loads (default: one load)",
    },
    "training_end": {
        "type": _parse_timestamp,
        "help": "examples before this time train the model (default: 4 days ago)",
    },
    "seed": {"type": int, "help": "varies the jitter"},
    "threads": {
        "type": int,
        "help": "the most calls that one Spark task has in flight",
    },
}


def _default_time_args(now: datetime) -> dict[str, object]:
    return {
        "as_of": now,
        "run_times": [now],
        "cuts": [],
        "training_end": now - timedelta(days=4),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="perdure", description="Run a job over an export or an inbox."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    defaults = _default_time_args(datetime.now(UTC))
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, source, *options = inspect.signature(job).parameters
        subparser.add_argument(source, help=_SOURCES[source])
        subparser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        for option in options:
            if option in _OPTIONS:
                default = defaults.get(option, argparse.SUPPRESS)
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", default=default, **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = _COMMANDS[options.pop("job")]
    output_path = options.pop("save")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
