"""Run the lake's jobs, reports and audits from a shell or a scheduler."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.months import MonthRange
from tallylake.plans.account_history import update_account_history
from tallylake.plans.account_totals import fold_account_totals
from tallylake.plans.compaction import compact_transactions
from tallylake.plans.corrections import propagate_corrections, upsert_rows
from tallylake.plans.curated import build_curated
from tallylake.plans.dimensions import load_dimensions
from tallylake.plans.end_to_end import (
    ReconciliationError,
    raw_to_curated,
    require_reconciled,
)
from tallylake.plans.erasure import erase_departed_customers
from tallylake.plans.known_accounts import known_accounts
from tallylake.plans.merge import add_new_rows
from tallylake.plans.orphans import release_orphans
from tallylake.plans.restatement import restate_segments
from tallylake.plans.rollback import roll_back
from tallylake.plans.summary import RunSummary
from tallylake.plans.transactions import load_transactions
from tallylake.queries.index import QUERIES
from tallylake.reports.questions import QUERY_NAMES, run_queries
from tallylake.reports.standard import AUDITS, REPORTS, run_report
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.catalog import Catalog
from tallylake.sources.lake import Lake
from tallylake.streaming import load as streaming_load
from tallylake.streaming import runner

log = logging.getLogger(__name__)

CommandHandler = Callable[[SparkSession, Namespace], object]

_DEFAULT_SHOW_ROWS = 50

# Jobs whose only required option is the lake's base path.
_MAINTENANCE_JOBS = (
    (
        "release-orphans",
        release_orphans,
        "Load quarantined rows whose account has since arrived.",
    ),
    (
        "correct",
        propagate_corrections,
        "Load batches as corrections and rebuild what they touch.",
    ),
    (
        "erase-departed",
        erase_departed_customers,
        "Erase customers that the newest snapshot lacks.",
    ),
    (
        "restate-segments",
        restate_segments,
        "Carry changed customer segments back into old months.",
    ),
    (
        "account-history",
        update_account_history,
        "Merge new snapshots into the account history.",
    ),
    (
        "account-totals",
        fold_account_totals,
        "Fold new batches into the lifetime account totals.",
    ),
    (
        "compact",
        compact_transactions,
        "Merge the small files that many loads leave in a month.",
    ),
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if row count reconciliation fails, else 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tallylake {args.command}").getOrCreate()
    try:
        result = args.action(spark, args)
    except ReconciliationError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, RunSummary):
        print(json.dumps(result.figures()))
    elif not isinstance(result, DataFrame):
        log.info("%s is done", args.command)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallylake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, summary: str | None = None
    ) -> ArgumentParser:
        summary = summary or _get_doc_summary(handler)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--base", required=True, help="the lake's folder, on any Spark store"
        )
        command.set_defaults(action=handler, output=None, rows=_DEFAULT_SHOW_ROWS)
        return command

    _add_job_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_job_commands(add_command: Callable[..., ArgumentParser]) -> None:
    run = add_command("run", _run)
    run.add_argument(
        "--database", help="register the curated tables in this catalog database"
    )
    for command in (run, add_command("load-dimensions", _load_dimensions)):
        command.add_argument(
            "--ingest-date", type=iso_day, help="of snapshots without a folder"
        )

    load = add_command("load-transactions", _load_transactions)
    load.add_argument(
        "--as-corrections", action="store_true", help="let re-sent rows replace old"
    )
    load.add_argument(
        "--check-headers", action="store_true", help="fail on reordered columns"
    )
    load.add_argument(
        "--batches-per-commit", type=int, help="work through a backlog in steps"
    )

    build = add_command("build-curated", _build_curated)
    build.add_argument("--until", type=iso_day, help="the last batch to take")
    build.add_argument("--full", action="store_true", help="rebuild every month")

    register = add_command("register", _register)
    register.add_argument("--database", required=True)
    register.add_argument(
        "--flat-copy", action="store_true", help="add an unpartitioned fact"
    )

    rollback = add_command("roll-back", _roll_back)
    rollback.add_argument(
        "--until", type=iso_day, required=True, help="the last batch to keep"
    )

    stream = add_command("stream-load", _stream_load)
    stream.add_argument(
        "--bytes-per-trigger", type=int, default=runner.BYTES_PER_TRIGGER
    )
    stream.add_argument(
        "--partitions", type=int, help="fixed by the first start of the stream"
    )
    stream.add_argument(
        "--max-file-age", type=int, help="days after which a file is not looked at"
    )
    stream.add_argument(
        "--every", help="an interval like '5 minutes'; default: catch up and stop"
    )

    for name, job, summary in _MAINTENANCE_JOBS:
        add_command(name, partial(_run_maintenance, job), summary)


def _add_query_commands(add_command: Callable[..., ArgumentParser]) -> None:
    report = add_command("report", _run_report)
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--period", type=MonthRange.parse, help="2026, 2026-03 or 2025-10..2026-06"
    )

    sql = add_command("ask", _run_business_queries)
    sql.add_argument("--database", required=True)
    sql.add_argument(
        "--question", action="append", choices=QUERY_NAMES, help="default: all nine"
    )

    audit = add_command("audit", _run_audit)
    audit.add_argument("name", choices=AUDITS)

    query = add_command("query", _run_query)
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {_get_doc_summary(job)}" for name, job in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--set", action="append", default=[], help="a parameter, as in year=2025"
    )

    for command in (report, audit, query):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, help=f"or print this many rows ({_DEFAULT_SHOW_ROWS})"
        )


def _get_doc_summary(func: Callable) -> str:
    return (func.__doc__ or "").partition("\n")[0]


def iso_day(text: str) -> str:
    """Validate an ISO date and normalize it to yyyy-MM-dd, the format of batch names."""
    return date.fromisoformat(text).isoformat()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load the snapshots and the transactions, then build the curated layer."""
    raw_to_curated(spark, args.base, args.ingest_date, args.database)


def _load_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Replace the typed customers, accounts and investments with their newest snapshots."""
    require_reconciled(load_dimensions(spark, args.base, args.ingest_date))


def _load_transactions(spark: SparkSession, args: Namespace) -> RunSummary:
    """Load the pending transaction batches into the typed layer."""
    summary = load_transactions(
        spark,
        args.base,
        merge=upsert_rows if args.as_corrections else add_new_rows,
        check_headers=args.check_headers,
        batches_per_commit=args.batches_per_commit,
    )
    require_reconciled(summary.reconciliations)
    return summary


def _build_curated(spark: SparkSession, args: Namespace) -> RunSummary:
    """Rebuild the curated month partitions affected by pending batches."""
    return build_curated(spark, args.base, args.until, full=args.full)


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back all batches after a cutoff date so that they can be reloaded."""
    roll_back(spark, args.base, args.until)


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the curated tables in the catalog and discover new month partitions."""
    catalog = Catalog(Lake(spark, args.base), args.database)
    catalog.register()
    if args.flat_copy:
        catalog.create_flat_fact()


def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Stream transaction files into a separate table as they arrive."""
    lake = Lake(spark, args.base)
    reader = runner.create_file_stream_reader(
        spark, args.bytes_per_trigger, args.max_file_age
    )
    stream_df = lake.landing.read_stream(TRANSACTIONS, reader)
    job = streaming_load.load_transactions(
        stream_df, lake, partial(known_accounts, lake)
    )
    runner.start(spark, job, args.every, args.partitions).awaitTermination()


def _run_maintenance(
    job: Callable[[SparkSession, str], object], spark: SparkSession, args: Namespace
) -> object:
    return job(spark, args.base)


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a standard report against the curated layer."""
    return run_report(Lake(spark, args.base), args.name, args.period)


def _run_business_queries(spark: SparkSession, args: Namespace) -> None:
    """Register the curated tables and run the business SQL queries against them."""
    Catalog(Lake(spark, args.base), args.database).register()
    for query_name, result_df in run_queries(
        spark, args.database, *args.question or ()
    ).items():
        print(query_name)
        result_df.show(args.rows, truncate=False)


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit the lake's deliveries, ledger, files or control totals."""
    return AUDITS[args.name](Lake(spark, args.base))


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined read-only query against a lake or a lake export."""
    query, kwargs = QUERIES[args.name], {}
    _, _, *params = inspect.signature(query).parameters.values()
    types = {param.name: type(param.default) for param in params}
    for name, _, value in (setting.partition("=") for setting in args.set):
        if name not in types:
            raise SystemExit(
                f"{args.name} takes {sorted(types) or 'no parameters'}, not {name!r}"
            )
        kwargs[name] = (
            date.fromisoformat(value) if types[name] is date else types[name](value)
        )
    return query(spark, args.base, **kwargs)
