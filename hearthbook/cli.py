"""Trustworthy monthly household figures from bank and card records, on Spark."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthbook import catalogue
from hearthbook.plans.batch import steps
from hearthbook.plans.books import JobConfig
from hearthbook.plans.households import publishing
from hearthbook.policy import DEFAULT_POLICY, Policy
from hearthbook.session import build_session
from hearthbook.sources.inputs import InputReader
from hearthbook.sources.lock import LEASE_SECONDS, RunInProgressError
from hearthbook.sources.schemas import SchemaMismatchError
from hearthbook.sources.tables import VersionNotFoundError
from hearthbook.sources.uploads import add_uploads, read_uploads
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.runner import TriggerConfig

_log = logging.getLogger("hearthbook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.command(args)
    except (
        steps.GateFailedError,
        VersionNotFoundError,
        RunInProgressError,
        SchemaMismatchError,
    ) as exc:
        _log.error("%s: %s", type(exc).__name__, exc)
        return 1
    return 0


def _list_queries(_: Namespace) -> None:
    """Show the queries and jobs that can be run."""
    for name, query in catalogue.queries().items():
        print(f"{name:31} {_summary(query)}")


def _run_query(args: Namespace) -> None:
    """Run a query or job."""
    query = catalogue.queries()[args.query]
    options = {
        name: (
            TriggerConfig(args.every, args.files_per_batch)
            if name == "pace"
            else getattr(args, name)
        )
        for name in _get_query_options(query)
    }
    config = JobConfig(_open_warehouse(args), args.policy, args.last_build)
    _output_result(query(_get_session(), args.data, config, **options), args)


def _run_sql(args: Namespace) -> None:
    """Run SQL against the warehouse tables and the canonical stage views."""
    spark = _get_session()
    if warehouse := _open_warehouse(args):
        warehouse.restore_names()
        spark.catalog.setCurrentDatabase(warehouse.name)
    if args.data and not (warehouse and warehouse.has(steps.STAGE_VIEWS[0])):
        steps.create_temp_stage_views(InputReader(spark, args.data).silver, args.policy)
    _output_result(spark.sql(args.statement), args)


def _upload_statements(args: Namespace) -> None:
    """Add the CSV statements in a folder to the input tables."""
    spark = _get_session()
    add_uploads(
        InputReader(spark, args.data), read_uploads(spark, args.folder, args.encoding)
    )


def _roll_back_households(args: Namespace) -> None:
    """Roll back the last change to the published household metrics."""
    publishing.roll_back(_open_warehouse(args))


def _roll_back_gold(args: Namespace) -> None:
    """Roll back the ledger, all Gold tables and the check results to the previous build."""
    steps.roll_back(_open_warehouse(args))


def _list_unused_folders(args: Namespace) -> None:
    """List the superseded folders of a warehouse. Nothing is removed."""
    for path in _open_warehouse(args).unused_folders():
        print(path)


def _get_session() -> SparkSession:
    return build_session("hearthbook")


def _open_warehouse(args: Namespace) -> Warehouse | None:
    if args.warehouse is None:
        return None
    return Warehouse(
        _get_session(), args.warehouse, args.database, lock_wait_seconds=args.wait
    )


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hearthbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_queries)
    query_parsers = add_command("run", _run_query).add_subparsers(
        dest="query", required=True, metavar="QUERY"
    )
    for name, query in catalogue.queries().items():
        query_parser = query_parsers.add_parser(
            name, help=_summary(query), description=query.__doc__
        )
        _add_query_arguments(query_parser)
        query_parser.add_argument(
            "--last-build", action="store_true", help="use the stored ledger and Gold"
        )
        for option, default in _get_query_options(query).items():
            _add_query_option(query_parser, option, default)

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    _add_query_arguments(sql_parser, needs_data=False)

    upload_parser = add_command("upload", _upload_statements)
    upload_parser.add_argument(
        "folder", help="holds source_name=<account>/layout=<layout>/<file>"
    )
    upload_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    upload_parser.add_argument(
        "--encoding", default="utf-8", help="default: %(default)s"
    )

    _add_warehouse_arguments(
        add_command("roll-back", _roll_back_households), required=True
    )
    _add_warehouse_arguments(
        add_command("roll-back-gold", _roll_back_gold), required=True
    )
    _add_warehouse_arguments(add_command("unused", _list_unused_folders), required=True)
    return parser


def _add_query_arguments(parser: ArgumentParser, needs_data: bool = True) -> None:
    parser.add_argument(
        "--data", required=needs_data, help="folder of the input tables"
    )
    parser.add_argument(
        "--policy", type=_load_policy, default=DEFAULT_POLICY, help="TOML file of rules"
    )
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    _add_warehouse_arguments(parser, required=False)


def _add_warehouse_arguments(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="shared folder of the stored tables"
    )
    parser.add_argument("--database", default="hearthbook", help="default: %(default)s")
    # The default timeout is long enough for a crashed run's lock lease to expire.
    parser.add_argument(
        "--wait",
        type=float,
        default=LEASE_SECONDS + 10,
        help="seconds to wait for another run",
    )


def _add_query_option(parser: ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    match default:
        case TriggerConfig():
            parser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="most files per micro-batch"
            )
        case False:
            parser.add_argument(flag, action="store_true")
        case date():
            parser.add_argument(
                flag, type=date.fromisoformat, default=default, help="%(default)s"
            )
        case (date(), *_):
            parser.add_argument(
                flag, type=date.fromisoformat, default=default, nargs="+"
            )
        case _:
            raise TypeError(f"The option {name} has no form on the command line.")


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Map a query's parameters to their defaults, skipping the session, data path and config."""
    parameters = list(inspect.signature(query).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[3:]}


def _summary(query: Callable[..., DataFrame]) -> str:
    return query.__doc__.splitlines()[0].replace("``", "")


def _load_policy(path: str) -> Policy:
    try:
        return Policy.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as exc:
        raise ArgumentTypeError(exc) from exc
