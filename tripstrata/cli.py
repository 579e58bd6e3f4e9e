"""The command line: update, watch, query and repair a lakehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.lakehouse.arrivals import watch_landing
from tripstrata.lakehouse.reports import PREDICTIONS, REPORTS
from tripstrata.lakehouse.runs import (
    DEFAULT_POLICY,
    RunPolicy,
    make_email_listener,
    run_with_retry,
)
from tripstrata.lakehouse.storage import (
    get_live_store,
    register_views,
    superseded_folders,
    count_table_rows,
)
from tripstrata.lakehouse.update import update_lakehouse
from tripstrata.maintenance.backfill import backfill_lakehouse
from tripstrata.maintenance.compaction import compact
from tripstrata.maintenance.retraction import retract_from_lakehouse
from tripstrata.quality.star_schema import check_star_schema
from tripstrata.reports.dashboard import publish_dashboard
from tripstrata.session import build_session
from tripstrata.sources.feeds import FEEDS
from tripstrata.sources.scratch import scratch_scope
from tripstrata.sources.store import FACT, TRIPS
from tripstrata.streaming.summaries import update_summaries

Command = Callable[[SparkSession, argparse.Namespace], None]

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new files through all layers and refresh the dashboard."""
    job = partial(_update_and_publish, spark, options, options.full_refresh)
    run_with_retry(spark, options.storage, job, _build_run_policy(options))


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an update whenever files arrive, until stopped."""
    job = partial(_update_and_publish, spark, options, full_refresh=False)
    watcher = watch_landing(
        spark,
        options.landing,
        options.storage,
        _build_run_policy(options),
        options.poll_seconds,
        job,
    )
    watcher.awaitTermination()


def tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the number of rows in each table."""
    count_table_rows(get_live_store(spark, options.storage)).show(truncate=False)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a statement over the tables, which are named without their layer."""
    register_views(get_live_store(spark, options.storage))
    _write_or_show(spark.sql(options.statement), options)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute a report, audit or model from the stored tables."""
    _write_or_show(
        REPORTS[options.name](get_live_store(spark, options.storage)), options
    )


def predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn from the trips before a date and predict the others."""
    trips = get_live_store(spark, options.storage).read(TRIPS)
    _write_or_show(PREDICTIONS[options.name](trips, options.cutoff), options)


def verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check that the star schema is whole, and fail if it is not."""
    broken = (
        check_star_schema(get_live_store(spark, options.storage))
        .filter("violations > 0")
        .collect()
    )
    if broken:
        raise SystemExit(
            "\n".join(
                f"{table}: {count} violations of {rule}"
                for table, rule, count in broken
            )
        )
    print("the star schema is whole")


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild pickup months of the fact table and refresh the dashboard."""
    store = get_live_store(spark, options.storage)
    backfill_lakehouse(store, options.months)
    publish_dashboard(store)


def retract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a delivered file back out of the star schema and all summaries, and refresh the dashboard."""
    store = get_live_store(spark, options.storage)
    changes = retract_from_lakehouse(
        store, _FEEDS_BY_NAME[options.feed], options.source_file
    )
    publish_dashboard(store)
    changes.groupBy("action").count().show()


def optimize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Gather the small files of the merged trips and the fact table into large, sorted ones."""
    store = get_live_store(spark, options.storage)
    for name in (TRIPS, FACT):
        print(
            f"{name}: rewrote {', '.join(map(str, compact(store, name))) or 'nothing'}"
        )


def superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that no table uses any more."""
    for folder in superseded_folders(spark, options.storage):
        print(folder)


def _update_and_publish(
    spark: SparkSession, options: argparse.Namespace, full_refresh: bool
) -> None:
    store = update_lakehouse(spark, options.landing, options.storage, full_refresh)
    publish_dashboard(store)
    if options.summaries:
        update_summaries(store)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _month(text: str) -> int:
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year * 100 + first_day.month


def _build_run_policy(options: argparse.Namespace) -> RunPolicy:
    mail = make_email_listener(options.smtp_host, options.mail_from, options.mail_to)
    return RunPolicy(
        options.retries, options.retry_wait_seconds, [mail] if options.mail_to else []
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--storage", required=True, help="the folder of the lakehouse's tables"
        )
        return options

    def add_run(command: Command) -> argparse.ArgumentParser:
        options = add(command)
        options.add_argument(
            "--landing", required=True, help="the folder in which files arrive"
        )
        options.add_argument(
            "--summaries", action="store_true", help="also update the running figures"
        )
        options.add_argument("--retries", type=int, default=DEFAULT_POLICY.retries)
        options.add_argument(
            "--retry-wait-seconds",
            type=float,
            default=DEFAULT_POLICY.retry_wait_seconds,
        )
        options.add_argument(
            "--mail-to", nargs="+", help="who hears of each start, success and failure"
        )
        options.add_argument("--mail-from", default="tripstrata@localhost")
        options.add_argument("--smtp-host", default="localhost")
        return options

    def add_query(command: Command) -> argparse.ArgumentParser:
        options = add(command)
        options.add_argument(
            "--output", help="a new folder to write the whole result to, as Parquet"
        )
        options.add_argument(
            "--rows", type=int, default=50, help="how many rows to show otherwise"
        )
        return options

    add_run(update).add_argument(
        "--full-refresh", action="store_true", help="rebuild every table"
    )
    add_run(watch).add_argument("--poll-seconds", type=float, default=60)
    add(tables)
    add_query(sql).add_argument("statement")
    add_query(report).add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    prediction = add_query(predict)
    prediction.add_argument("name", choices=PREDICTIONS)
    prediction.add_argument("cutoff", type=date.fromisoformat, metavar="yyyy-MM-dd")
    add(verify)
    add(backfill).add_argument("months", nargs="+", type=_month, metavar="yyyy-MM")
    retraction = add(retract)
    retraction.add_argument("feed", choices=_FEEDS_BY_NAME)
    retraction.add_argument("source_file")
    add(optimize)
    add(superseded)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    with scratch_scope():
        options.command(build_session(), options)
