"""Run any job from the command line. A job's keyword arguments become its options."""

import inspect
import json
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date
from typing import get_args

from pyspark.sql.types import StructField

from lendlake.jobs import Job, all_jobs
from lendlake.plans.loading.migrations import Add, Drop, BackfillValues, Resize, Retype
from lendlake.plans.loading.typed_inserts import Insert, Rows, Step
from lendlake.plans.loading.value_lists import ValueList
from lendlake.session import build_session
from lendlake.sources.database import Database
from lendlake.sources.schemas import ColumnSpec
from lendlake.streaming import Pacing

_STEP_TYPES = {cls.__name__.lower(): cls for cls in (Insert, Add, Drop, Retype, Resize)}
_FILLS_HELP = (
    "a list of {name, type, fill as SQL}, optionally with required, max_length, allowed"
)
_STEPS_HELP = "; ".join(
    f"{name}: {', '.join(cls._fields)}" for name, cls in _STEP_TYPES.items()
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, source_dirs, save_to = (
        options.pop(name) for name in ("job", "source", "save_to")
    )
    spark = build_session()
    result_df = job(spark, Database(spark, *source_dirs), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lendlake", description="Spark jobs for lending libraries."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_options(job_parser, job)
    return parser


def _add_options(parser: ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "source", nargs="+", help="folders of tables; the first with a table wins"
    )
    parser.add_argument("--save-to", help="write the result to this new Parquet folder")
    converters = {
        int: int,
        float: float,
        str: str,
        str | None: str,
        Rows: str,
        date: _day,
    }
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        default = parameter.default
        if name == "output":
            parser.add_argument(
                flag, required=True, help="folder for the tables that it writes"
            )
        elif annotation is Pacing:
            parser.add_argument(
                "--every",
                dest=name,
                default=default,
                type=lambda interval: Pacing(interval=interval),
                metavar="INTERVAL",
                help='keep running and look for new files this often, such as "30 seconds"',
            )
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif annotation == Sequence[date] | None:
            parser.add_argument(flag, type=_day, nargs="+")
        elif annotation == BackfillValues | None:
            parser.add_argument(
                flag, type=_fills_option, metavar="JSON", help=_FILLS_HELP
            )
        elif annotation in (Sequence[Resize], Sequence[ValueList]):
            [change_type] = get_args(annotation)
            parser.add_argument(
                flag,
                type=lambda text, change_type=change_type: change_type(
                    **json.loads(text)
                ),
                nargs="+",
                default=default,
                metavar="JSON",
                help=f"each with {', '.join(change_type._fields)}",
            )
        elif annotation == Sequence[Step]:
            help_text = f'each with a "kind" and its fields ({_STEPS_HELP}); fills are {_FILLS_HELP}'
            parser.add_argument(
                flag,
                type=_step,
                nargs="+",
                required=True,
                metavar="JSON",
                help=help_text,
            )
        elif default is parameter.empty and parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(flag, type=converters[annotation], required=True)
        elif annotation in converters:
            parser.add_argument(
                flag,
                type=converters[annotation],
                default=default,
                help="default: %(default)s",
            )


def _step(text: str) -> Step:
    fields = json.loads(text)
    if fields.get("kind") not in _STEP_TYPES:
        raise ValueError(text)
    if "fills" in fields:
        fields["fills"] = dict(_parse_fill(**column) for column in fields["fills"])
    return _STEP_TYPES[fields.pop("kind")](**fields)


def _fills_option(text: str) -> BackfillValues:
    return dict(_parse_fill(**column) for column in json.loads(text))


def _parse_fill(
    name: str, type: str, fill: str, allowed: Sequence[str] = (), **constraints
) -> tuple:
    data_type = StructField.fromJson({"name": name, "type": type}).dataType
    return (
        ColumnSpec(
            name, data_type, allowed=tuple(map(str.upper, allowed)), **constraints
        ),
        fill,
    )


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
