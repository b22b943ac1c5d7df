"""Command-line interface: ``costloom QUERY SOURCE [options]``.

Each query's options are generated from its keyword-only parameters, and its help from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from costloom.catalog import QUERIES
from costloom.params import DateRange, TopN
from costloom.session import build_session
from costloom.sources.readers import tables_in
from costloom.streaming.runner import TriggerConfig

_PARSERS = {date: date.fromisoformat, DateRange: DateRange.parse, TopN: str}

# Help text for shared options. Query-specific options are documented in the query's description.
_OPTION_HELP = {
    "dates": "FIRST..LAST, both days included; either may be left out",
    "discount": "fraction off list price",
    "first_load_through": "without it, the end of last month",
    "grain": "length of the periods in time_key",
    "report_date": "the day that counts as today, in place of the clock's",
    "stored_costs": "path of a cost_per_query table to read instead of the metering",
    "target": "folder of the tables to maintain; without it this is a trial run",
    "top_n": "a number, or all",
    "train_through": "without it, the end of last month",
}

_PERIOD_COST_ORDER = ["time_key", "cost_usd:desc"]
_DISPLAY_ORDER = {
    "active_tenant_mapping": ["tenant_id", "principal_name"],
    "cost_per_query": ["query_attributed_dollars_estimation:desc"],
    "self_check_run": ["check_no", "label"],
    "serverless_vs_classic": ["total_estimated_cost_usd:desc"],
    "statement_detail": ["cost_rank"],
    "statement_detail_page": [
        "cost_rank",
        "query_attributed_dollars_with_discount:desc",
    ],
    "tenant_cost_by_tag": _PERIOD_COST_ORDER,
    "tenant_cost_query_share": _PERIOD_COST_ORDER,
    "untagged_spend": ["time_key", "resolution_method", "cost_usd:desc"],
    "warehouse_cost": _PERIOD_COST_ORDER,
}

# Leading and trailing whitespace is significant in tenant tags, so disable default CSV trimming.
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {"header": True, "escape": '"'} | _PRESERVE_WHITESPACE_OPTIONS,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("costloom").setLevel(logging.INFO)
    run(build_session(args.local_cores), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "costloom", description="Cost attribution and chargeback."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in sorted(QUERIES.items()):
        doc = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "source", help="folder with a <table>.parquet for each input table"
        )
        for parameter in _get_keyword_parameters(query):
            _add_option(subparser, parameter)
        _add_general_options(subparser)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query and save or show its result."""
    query = QUERIES[args.query]
    options = vars(args).copy()
    if "every" in options:
        options["pace"] = TriggerConfig(
            args.every, args.files_per_batch, args.keep_versions
        )
    source = tables_in(args.source) | dict(args.table)
    result = query(
        spark,
        source,
        **{p.name: options[p.name] for p in _get_keyword_parameters(query)},
    )

    # show() only needs a top-N sort. Saving needs a full sort, so it is opt-in via --order-by.
    if order := args.order_by or (
        None if args.output else _DISPLAY_ORDER.get(args.query)
    ):
        terms = (term.partition(":") for term in order)
        result = result.sort(
            [
                desc(name) if direction == "desc" else name
                for name, _, direction in terms
            ]
        )
    if args.output:
        result.write.save(args.output, args.format, **_WRITE_OPTIONS[args.format])
    else:
        result.show(args.show, truncate=40)


def _get_keyword_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(query, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--every", help='keep running, with a batch every e.g. "15 minutes"'
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        parser.add_argument(
            "--keep-versions", type=int, help="remove this run's older writes"
        )
        return
    flag = "--" + parameter.name.replace("_", "-")
    kwargs = _get_argument_kwargs(parameter.annotation)
    help_text = f"{_OPTION_HELP.get(parameter.name, '')} (default: %(default)s)"
    parser.add_argument(flag, default=parameter.default, help=help_text, **kwargs)


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    type_args = get_args(annotation)
    if NoneType in type_args:
        return _get_argument_kwargs(type_args[0])
    if get_origin(annotation) is Literal:
        return {"choices": type_args}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": type_args[0], "metavar": "VALUE"}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _PARSERS.get(annotation, annotation)}


def _add_general_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("general options")
    group.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "LOCATION"),
        help="take an input table from another path or from the catalog",
    )
    group.add_argument(
        "--output", help="save the result in this new folder instead of showing it"
    )
    group.add_argument("--format", default="parquet", choices=_WRITE_OPTIONS)
    group.add_argument(
        "--order-by", nargs="+", metavar="COLUMN[:desc]", help="sort the result"
    )
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: 20"
    )
    group.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
