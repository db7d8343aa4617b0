"""Compile forest carbon reports from the raw output of a landscape simulation.

A SOURCE is a folder of Parquet tables, a folder that another command wrote, csv:FOLDER,
sqlite:FILE, catalog:SCHEMA or a jdbc: URL.
"""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from standledger.catalogue import Rules, load_rules, read_catalogue
from standledger.catalogue.default import get_default_document
from standledger.catalogue.validation import find_validation_errors
from standledger.errors import CatalogueError, InputError, StoreError
from standledger.operators.star_options import StarOptions
from standledger.plans import batches, incremental, transfer
from standledger.plans.compile import compile_flat, compile_star
from standledger.plans.consolidate import consolidate_table_sets
from standledger.queries.index import all_queries
from standledger.session import session_builder
from standledger.sources import schemas
from standledger.sources.database import MAX_CONNECTIONS
from standledger.sources.opening import open_source
from standledger.sources.runs import StarRun
from standledger.sources.store import TableStore
from standledger.sources.tables import TableSource
from standledger.streaming import reports as live
from standledger.streaming.deliveries import AVAILABLE_NOW, read_parquet_stream

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("standledger").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (CatalogueError, InputError, StoreError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _compile_star(args: Namespace) -> None:
    """Compile a star run into its twelve reports."""
    store = compile_star(
        _get_spark(),
        _source(args),
        args.target,
        _load_rules_from_args(args),
        _build_star_options(args),
    )
    _publish_if_requested(store, args)


def _compile_flat(args: Namespace) -> None:
    """Compile a flat run into up to nine reports, under TARGET/title."""
    source = open_source(_get_spark(), args.source, args.title, args.connections)
    store = compile_flat(
        _get_spark(), args.title, source, args.target, _load_rules_from_args(args)
    )
    if store:
        _publish_if_requested(store, args)


def _compile_batches(args: Namespace) -> None:
    """Compile each batch of a star run on its own, skipping those that are complete."""
    batches.compile_batches(
        _get_spark(),
        _source(args),
        args.target,
        _load_rules_from_args(args),
        _build_star_options(args),
        only=args.batch,
        resume=not args.afresh,
        cleanup=args.cleanup,
        wave_size=args.wave_size,
        wave_locations=args.wave_locations,
        register=args.register,
    )


def _consolidate(args: Namespace) -> None:
    """Fold suffixed table sets into one star run, and compile its reports."""
    source = _source(args)
    options = _build_star_options(args)
    _publish_if_requested(
        consolidate_table_sets(
            _get_spark(), source, args.target, _load_rules_from_args(args), options
        ),
        args,
    )


def _merge_batches(args: Namespace) -> None:
    """Merge the batches of a star run into flux reports for the whole run."""
    _publish_if_requested(
        batches.merge_batches(
            _get_spark(), _source(args), args.target, _load_rules_from_args(args)
        ),
        args,
    )


def _merge_fluxes(args: Namespace) -> None:
    """Add a late delivery of raw_fluxes to stored flat reports, once."""
    fluxes = _source(args).read("raw_fluxes")
    incremental.merge_fluxes(
        _get_spark(), fluxes, args.target, args.delivery, _load_rules_from_args(args)
    )


def _merge_disturbances(args: Namespace) -> None:
    """Add a late delivery of raw_fluxes and raw_disturbances to stored flat reports, once."""
    incremental.merge_disturbances(
        _get_spark(),
        _source(args),
        args.target,
        args.delivery,
        _load_rules_from_args(args),
    )


def _register(args: Namespace) -> None:
    """Name a target's tables in a schema of Spark's catalog; later jobs keep the names current."""
    TableStore(_get_spark(), args.target).completed().register(args.schema)


def _convert(args: Namespace) -> None:
    """Convert a star run into the five flat tables."""
    transfer.convert_to_flat(_get_spark(), _source(args), args.target)


def _publish(args: Namespace) -> None:
    """Copy finished reports into a database."""
    transfer.publish_reports(
        _get_spark(), args.source, args.url, args.schema, connections=args.connections
    )


def _export(args: Namespace) -> None:
    """Export a run's reports for hand-over, with or without its raw tables."""
    sources = [_source(args, source) for source in args.source]
    transfer.export_run(_get_spark(), sources, args.target, args.include_raw)


def _follow(args: Namespace) -> None:
    """Keep a report current from Parquet files that arrive in INBOX/table."""
    spark, target = _get_spark(), args.target
    trigger = (
        {"processingTime": f"{args.every} seconds"} if args.every else AVAILABLE_NOW
    )

    def flat(table: str) -> DataFrame:
        schema = schemas.flat_schema(table, args.classifiers)
        return read_parquet_stream(spark, f"{args.inbox}/{table}", schema)

    if args.report == "stock-changes":
        if not args.dimensions:
            raise InputError("stock-changes needs --dimensions")
        run = StarRun(open_source(spark, args.dimensions))
        fluxes = read_parquet_stream(
            spark, f"{args.inbox}/fluxes", schemas.star_schema("fluxes")
        )
        query = live.stream_star_stock_changes(
            fluxes, run, _load_rules_from_args(args), target, trigger
        )
    elif not args.classifiers:
        raise InputError(f"{args.report} needs --classifiers")
    elif args.report == "fluxes":
        query = live.stream_flat_fluxes(
            flat("raw_fluxes"), _load_rules_from_args(args), target, trigger
        )
    elif args.report == "pools":
        pools, ages = flat("raw_pools"), flat("raw_ages")
        query = live.stream_flat_pools(
            pools, ages, _load_rules_from_args(args), target, trigger
        )
    elif args.report == "disturbances":
        events = flat("raw_disturbances")
        fluxes = flat("raw_fluxes")
        query = live.stream_disturbances(events, fluxes, target, trigger)
    else:
        query = live.stream_progress(
            flat("raw_areas"), args.classifiers[0], target, trigger
        )
    query.awaitTermination()


def _check_catalogue(args: Namespace) -> int:
    """List the faults of a catalogue file. The exit status is 1 if it has any."""
    faults = (
        find_validation_errors(read_catalogue(_get_spark(), args.file))
        .drop("catalogue")
        .collect()
    )
    for fault in faults:
        print(*fault, sep="\t")
    return int(bool(faults))


def _default_catalogue(args: Namespace) -> None:
    """Print the built-in catalogue as JSON, as a start for one's own."""
    print(json.dumps(get_default_document(), indent=2))


def _tables(args: Namespace) -> None:
    """List the folders of the tables in a target, and those that are no longer used."""
    store = TableStore(_get_spark(), args.target).completed()
    for name in store.names():
        print(name, *store.folders(name), sep="\t")
    for folder in store.unused_folders():
        print("(unused)", folder, sep="\t")


def _query(args: Namespace) -> None:
    """Run a ready-made query on a project folder."""
    result = all_queries()[args.name](_get_spark(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="standledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, positionals: str, *groups: Callable) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(command=run)
        for positional in positionals.split():
            sub.add_argument(positional, metavar=positional.upper())
        for add_group in groups:
            add_group(sub)
        return sub

    command(
        _compile_star,
        "source target",
        _add_schema,
        _add_catalogue,
        _add_star,
        _add_hand_on,
    )
    command(
        _compile_flat,
        "title source target",
        _add_connections,
        _add_catalogue,
        _add_hand_on,
    )
    command(
        _consolidate,
        "source target",
        _add_schema,
        _add_catalogue,
        _add_star,
        _add_hand_on,
    )

    sub = command(
        _compile_batches, "source target", _add_schema, _add_catalogue, _add_star
    )
    sub.add_argument(
        "--batch", nargs="+", type=_batch, help="redo these batches (numbers or null)"
    )
    sub.add_argument(
        "--afresh", action="store_true", help="keep nothing that TARGET has"
    )
    sub.add_argument(
        "--cleanup", action="store_true", help="remove working tables when done"
    )
    sub.add_argument(
        "--wave-size", type=int, default=batches.WAVE_SIZE, help="batches per commit"
    )
    sub.add_argument(
        "--wave-locations", type=int, default=batches.WAVE_LOCATIONS, help="likewise"
    )
    sub.add_argument(
        "--register", metavar="SCHEMA", help="name each batch's reports there"
    )

    command(_merge_batches, "source target", _add_schema, _add_catalogue, _add_hand_on)
    command(_merge_fluxes, "delivery source target", _add_schema, _add_catalogue)
    command(_merge_disturbances, "delivery source target", _add_schema, _add_catalogue)
    command(_register, "target schema")
    command(_convert, "source target", _add_schema)

    sub = command(_publish, "source url", _add_connections)
    sub.add_argument("--schema", help="schema to copy into; it is created if need be")

    sub = command(_export, "target", _add_schema)
    sub.add_argument(
        "source", nargs="+", metavar="SOURCE", help="the reports and the raw tables"
    )
    sub.add_argument(
        "--include-raw", action="store_true", help="also copy the raw tables"
    )

    sub = command(_follow, "inbox target", _add_catalogue)
    sub.add_argument(
        "--report",
        required=True,
        choices=["fluxes", "pools", "disturbances", "progress", "stock-changes"],
    )
    sub.add_argument(
        "--classifiers", nargs="+", help="of a flat run; progress is by the first"
    )
    sub.add_argument(
        "--dimensions", metavar="SOURCE", help="the other tables of a star run"
    )
    sub.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running after catching up"
    )

    command(_check_catalogue, "file")
    command(_default_catalogue, "")
    command(_tables, "target")

    sub = command(_query, "")
    sub.add_argument(
        "name", metavar="NAME", choices=sorted(all_queries()), help="%(choices)s"
    )
    sub.add_argument("folder", metavar="FOLDER")
    sub.add_argument("--output", help="write all rows to this new Parquet folder")
    return parser


def _add_schema(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source-schema", help="the schema of SOURCE that holds the run"
    )
    _add_connections(parser)


def _add_connections(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--connections", type=int, default=MAX_CONNECTIONS, help="per database table"
    )


def _add_catalogue(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalogue", help="a JSON catalogue to use in place of the built-in one"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop if the catalogue has faults"
    )


def _add_star(parser: ArgumentParser) -> None:
    for name, choices in StarOptions.choices().items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", choices=choices, default=choices[0]
        )
    parser.add_argument(
        "--all-signs", action="store_true", help="keep flux totals of 0 or less"
    )


def _add_hand_on(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--register", metavar="SCHEMA", help="list the reports in Spark's catalog"
    )
    parser.add_argument(
        "--publish", metavar="URL", help="also copy the reports to this database"
    )
    parser.add_argument("--publish-schema", help="the schema to copy them into")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _source(args: Namespace, source: str | None = None) -> TableSource:
    return open_source(
        _get_spark(), source or args.source, args.source_schema, args.connections
    )


def _load_rules_from_args(args: Namespace) -> Rules:
    return load_rules(_get_spark(), args.catalogue, args.strict)


def _build_star_options(args: Namespace) -> StarOptions:
    chosen = {name: getattr(args, name) for name in StarOptions.choices()}
    return StarOptions(positive_only=not args.all_signs, **chosen)


def _batch(text: str) -> int | None:
    return None if text.lower() == "null" else int(text)


def _publish_if_requested(store: TableStore, args: Namespace) -> None:
    if args.register:
        store.register(args.register)
    if args.publish:
        transfer.publish_reports(
            store.spark,
            store,
            args.publish,
            args.publish_schema,
            connections=args.connections,
        )
