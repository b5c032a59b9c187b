"""Run any plan from the command line. Its keyword parameters are its options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException

from deskmill.plans import SAMPLE_TENANT, SNAPSHOT_TIME
from deskmill.plans.catalog import PLANS
from deskmill.runtime import scratch_scope
from deskmill.session import build_session


def moment(text: str) -> datetime:
    """Parse an ISO timestamp or `now` as a UTC datetime. Assume UTC if no offset is given."""
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def flag(text: str) -> bool:
    """Parse `true` or `false` as a boolean."""
    if text not in ("true", "false"):
        raise ValueError(text)
    return text == "true"


_ARG_PARSERS = {datetime: moment, date: date.fromisoformat, bool: flag}


def _argument_type_options(annotation: Any) -> dict[str, Any]:
    """Return argparse options for a type annotation. Optional types parse "" as None."""
    member_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    if get_origin(member_types[0]) is Sequence:
        return {"nargs": "*"}
    parse = _ARG_PARSERS.get(member_types[0], member_types[0])

    def optional(text: str) -> Any:
        return parse(text) if text else None

    return {"type": optional if NoneType in member_types else parse}


def _argument_default_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Use the plan's default, but never the sample tenant or snapshot time in a real run."""
    if parameter.default == SAMPLE_TENANT:
        return {"required": True}
    default = "now" if parameter.default == SNAPSHOT_TIME else parameter.default
    return {"default": default, "help": "default: %(default)s"}


def build_parser(plans: Mapping[str, Callable] = PLANS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(prog="deskmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in plans.items():
        summary = plan.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=plan.__doc__)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
        for parameter in inspect.signature(plan).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                type_hint = get_type_hints(plan)[parameter.name]
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    **_argument_type_options(type_hint),
                    **_argument_default_options(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, plans: Mapping[str, Callable] = PLANS
) -> None:
    """Run the selected plan, print or save its result, and clean up its scratch files."""
    options = vars(build_parser(plans).parse_args(argv))
    plan_name, master, output_path, num_rows = (
        options.pop(key) for key in ("plan", "master", "save", "show")
    )
    spark = build_session(master)
    try:
        with scratch_scope(spark):
            result_df = plans[plan_name](spark, **options)
            if output_path:
                result_df.write.parquet(output_path)
            else:
                result_df.show(num_rows, truncate=40)
    except (AnalysisException, ValueError) as error:
        raise SystemExit(f"deskmill {plan_name}: {error}") from error
