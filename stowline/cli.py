"""Command-line interface: run jobs, manage or query a store, or run SQL."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from stowline.analytics.questions import READ_KINDS
from stowline.analytics.views import run_sql
from stowline.jobs import (
    batches,
    checks,
    history,
    planning,
    questions,
    reports,
    storage,
    streams,
)
from stowline.jobs.common import OnStore
from stowline.model import CHANGE_REQUESTS
from stowline.session import build_session
from stowline.sources.inventory_store import InventoryStore
from stowline.sources.parquet import read_inventory

JOB_MODULES = (storage, batches, history, checks, questions, reports, planning, streams)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "run" and not (options.data or options.store):
        parser.error("run needs --data, --store or both")
    if options.command == "run" and options.out:
        if "out_dir" not in inspect.signature(discover_jobs()[options.job]).parameters:
            parser.error(f"{options.job} keeps no tables; use --save for its result")
    active_session = SparkSession.getActiveSession()
    with nullcontext(active_session) if active_session else build_session() as spark:
        result = options.action(spark, options)
        if isinstance(result, str):
            print(result)
        elif options.save:
            result.write.parquet(options.save)
        else:
            result.show(options.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stowline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs.")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if it is not saved"
    )

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run, output_parser)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("--data", help="the folder of input tables")
    run_parser.add_argument(
        "--store", help="a store to read and change instead of the folder's inventory"
    )
    run_parser.add_argument("--out", help="where a job that writes keeps its tables")

    sql_parser = add_command("sql", _sql, output_parser)
    sql_parser.add_argument(
        "statement", help="SQL text, with :name for each bound value"
    )
    sql_parser.add_argument(
        "--values", type=json.loads, help="the bound values, as a JSON object"
    )
    source_group = sql_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="a folder of input tables")
    source_group.add_argument("--store", help="an inventory store")

    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument("store", help="the store's folder")
    add_command("create", _create, store_parser).add_argument(
        "--data", help="a folder of tables to load"
    )
    add_command("apply", _apply, store_parser).add_argument(
        "log", help="Parquet change requests"
    )
    ask_parser = add_command("ask", _ask, store_parser, output_parser)
    ask_parser.add_argument("kind", choices=READ_KINDS)
    ask_parser.add_argument(
        "keys", nargs="+", help="the ids or file types to answer for"
    )
    add_command("clear", _clear, store_parser)
    add_command("drop", _drop, store_parser)
    return parser


def _open_existing_store(spark: SparkSession, root: str) -> InventoryStore:
    store = InventoryStore(spark, root)
    if not store.exists():
        raise SystemExit(
            f"There is no inventory store at {root}. Make one with 'create'."
        )
    return store


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on a data folder or a store."""
    source = options.data
    job_kwargs = {"out_dir": options.out} if options.out else {}
    if options.store:
        source = OnStore(_open_existing_store(spark, options.store).root, options.data)
    return discover_jobs()[options.job](spark, source, **job_kwargs)


def _ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one kind of query against a store for the given keys."""
    return (
        _open_existing_store(spark, options.store)
        .ask(options.kind, *options.keys)
        .orderBy("seq")
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL over the tables and derived views."""
    if options.store:
        inventory = _open_existing_store(spark, options.store).inventory()
    else:
        inventory = read_inventory(spark, options.data)
    return run_sql(spark, inventory, options.statement, options.values)


def _create(spark: SparkSession, options: argparse.Namespace) -> str:
    """Create an inventory store, unless it exists."""
    initial_inventory = read_inventory(spark, options.data) if options.data else None
    return (
        "Created."
        if InventoryStore(spark, options.store).create(initial_inventory)
        else "Exists already."
    )


def _apply(spark: SparkSession, options: argparse.Namespace) -> str:
    """Apply a log of change requests to a store."""
    log = spark.read.schema(CHANGE_REQUESTS).parquet(options.log)
    return (
        "Applied."
        if _open_existing_store(spark, options.store).apply_log(log)
        else "Nothing new."
    )


def _clear(spark: SparkSession, options: argparse.Namespace) -> str:
    """Empty a store's tables."""
    InventoryStore(spark, options.store).clear()
    return "Cleared."


def _drop(spark: SparkSession, options: argparse.Namespace) -> str:
    """Drop a store's tables and views, and list the folders that can then be deleted."""
    store = InventoryStore(spark, options.store)
    store.drop_inventory()
    return "\n".join(["Dropped.", *store.unlisted_folders()])
