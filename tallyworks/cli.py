"""Command-line interface: run ``tallyworks <command>``, or pass the same arguments through ``spark-submit``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.configuration import Configuration
from tallyworks.models.scoring import score_customers
from tallyworks.plans import (
    campaign_reviews,
    deliveries,
    retail_load,
    retail_marts,
    retail_offers,
    retail_split_load,
    review_batches,
    school_export,
    school_import,
    school_merge,
    school_run,
)
from tallyworks.registry import QUERIES, register_views, run_query
from tallyworks.retail.cleaning import Retail
from tallyworks.school.records import SOURCES, School
from tallyworks.session import build_session
from tallyworks.sources.store import Store
from tallyworks.sources.tables import SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print the first rows of its result or write the full result as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:31}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return
    try:
        config = (
            Configuration.from_file(args.settings) if args.settings else Configuration()
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = build_session(f"tallyworks {args.command}", settings=config.spark)
    result = args.action(spark, args, config)
    if isinstance(result, str):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        _order_rows(result, args.order_by).show(args.rows, truncate=60)


def _order_rows(df: DataFrame, order_by: str | None) -> DataFrame:
    """Order rows for display, by all columns by default. With ``show``, Spark runs a top-N instead of a full sort."""
    return df.sparkSession.sql(
        f"SELECT * FROM {{result}} ORDER BY {order_by or 'ALL'}", result=df
    )


def _run(spark: SparkSession, args: Namespace, config: Configuration) -> DataFrame:
    """Run a report, job, stream or model on a directory of tables."""
    cli_options = {
        "store": args.store and Store(spark, args.store),
        "every": args.every,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if (
        unsupported := options.keys()
        - inspect.signature(QUERIES[args.name]).parameters.keys()
    ):
        raise SystemExit(f"{args.name} takes no --{min(unsupported)}")
    return run_query(args.name, spark, args.tables, config, **options)


def _load_retail(
    spark: SparkSession, args: Namespace, config: Configuration
) -> DataFrame:
    """Load the retail TSV files into a store and reconcile row counts."""
    if retail_split_load.has_split_layout(spark, args.files, config.retail_files):
        return retail_split_load.load_split_files(
            spark, args.files, args.store, config.retail_files
        )
    return retail_load.load_files(
        Store(spark, args.store), args.files, config.retail_files
    )


def _loyalty(spark: SparkSession, args: Namespace, config: Configuration) -> DataFrame:
    """Build and store the marts and the four personalized offer lists from the retail files."""
    campaign = config.retail.campaign
    margin = config.retail.margin
    store = retail_offers.run_loyalty_job(
        spark, args.files, args.store, campaign, margin, config.retail_files
    )
    return retail_offers.read_all_offers(store)


def _merge_delivery(
    spark: SparkSession, args: Namespace, config: Configuration
) -> DataFrame:
    """Merge a directory of new, late-arriving and resent receipts into the stored history and periods."""
    return retail_marts.merge_delivery(
        Store(spark, args.store), Retail.open(spark, args.tables)
    )


def _refresh_groups(
    spark: SparkSession, args: Namespace, config: Configuration
) -> DataFrame:
    """Rebuild the groups mart from the merged history and show the marts' control totals."""
    store = Store(spark, args.store)
    retail_marts.refresh_groups(store, config.retail.analysis_day, config.retail.margin)
    return retail_marts.compute_control_totals(store)


def _offer_marts(
    spark: SparkSession, args: Namespace, config: Configuration
) -> DataFrame:
    """Refresh the marts used to query offers and group metrics from SQL, and show their control totals."""
    store = Store(spark, args.store)
    retail = Retail.open(spark, args.tables)
    campaign_reviews.refresh_offer_marts(
        store, retail, config.retail.analysis_time, config.retail.margin
    )
    return retail_marts.compute_control_totals(store)


def _score(spark: SparkSession, args: Namespace, config: Configuration) -> DataFrame:
    """Score customers as of the analysis date with the trained model saved in a store."""
    return score_customers(
        Store(spark, args.store), Retail.open(spark, args.tables), config.retail
    )


def _import_school(
    spark: SparkSession, args: Namespace, config: Configuration
) -> DataFrame:
    """Append a delivery of school CSV files to a store and list orphaned references."""
    store = Store(spark, args.store)
    school_import.import_csv(
        store,
        args.files,
        args.with_ids,
        config.school_files,
        args.delivery,
        args.corrected,
    )
    return store.read(deliveries.ORPHANS)


def _merge_school(
    spark: SparkSession, args: Namespace, config: Configuration
) -> DataFrame:
    """Merge a CSV delivery into a live school store and show the import status of every file so far."""
    store = Store(spark, args.store)
    school_merge.merge_delivery(
        store,
        args.files,
        args.with_ids,
        config.school_files,
        args.delivery,
        args.corrected,
    )
    files = store.read(deliveries.IMPORTED_FILES)
    return files.selectExpr(
        "reading", "source", "name", "state", "records - known_records AS new_records"
    )


def _export_school(spark: SparkSession, args: Namespace, config: Configuration) -> str:
    """Export the school tables as CSV files and print the output path."""
    school = School.open(spark, args.tables)
    return school_export.export_csv(
        spark, school, args.files, args.with_ids, config.school_files
    )


def _close_reviews(
    spark: SparkSession, args: Namespace, config: Configuration
) -> DataFrame:
    """Apply a Parquet batch of review calls to a store initialized from the school tables."""
    store = Store(spark, args.store)
    review_batches.initialize_store(store, args.tables)
    return review_batches.close_review_batch(
        store, _read_review_calls(spark, args.calls)
    )


def _school(spark: SparkSession, args: Namespace, config: Configuration) -> DataFrame:
    """Build the reports and a new export from the school files and review calls."""
    calls = _read_review_calls(spark, args.calls)
    options = (config.school, args.with_ids, config.school_files)
    return school_run.reconcile(
        spark,
        school_run.run_school_job(spark, args.files, calls, args.folder, *options),
    )


def _read_review_calls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["review_calls"]).parquet(path)


def _sql(spark: SparkSession, args: Namespace, config: Configuration) -> DataFrame:
    """Run Spark SQL against the tables in a directory or store and any requested report views."""
    register_views(spark, args.tables, args.reports, config)
    return spark.sql(args.statement)


def _folders(spark: SparkSession, args: Namespace, config: Configuration) -> str:
    """List a store's Parquet directories, marked as current or superseded (safe to delete)."""
    store = Store(spark, args.store)
    return "\n".join(
        f"{state}\t{table}\t{folder}"
        for state, list_folders in (
            ("current", store.folders),
            ("superseded", store.superseded_folders),
        )
        for table in store.tables()
        for folder in list_folders(table)
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyworks",
        description="Loyalty-card and peer-review analytics on Spark.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List everything that the run command accepts.")

    def add_command(name: str, action: Callable, *positionals: str) -> ArgumentParser:
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        command.set_defaults(action=action)
        for positional in positionals:
            command.add_argument(
                positional,
                metavar=positional,
                choices=QUERIES if positional == "name" else None,
            )
        command.add_argument(
            "--settings",
            metavar="FILE",
            help="TOML file of settings that differ from the defaults",
        )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="new folder to write the whole result to as Parquet",
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
        command.add_argument(
            "--order-by",
            metavar="SQL",
            help='the order of printed rows, for example "xp DESC"',
        )
        return command

    run_parser = add_command("run", _run, "name", "tables")
    run_parser.add_argument(
        "--store",
        metavar="FOLDER",
        help="where a job, stream or model keeps its tables",
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep a stream running, for example "1 minute"',
    )
    add_command("load-retail", _load_retail, "files", "store")
    add_command("loyalty", _loyalty, "files", "store")
    add_command("merge-delivery", _merge_delivery, "tables", "store")
    add_command("refresh-groups", _refresh_groups, "store")
    add_command("offer-marts", _offer_marts, "tables", "store")
    add_command("score", _score, "tables", "store")
    import_parser = add_command("import-school", _import_school, "files", "store")
    merge_parser = add_command("merge-school", _merge_school, "files", "store")
    for command in (import_parser, merge_parser):
        command.add_argument(
            "--delivery",
            default="",
            metavar="NAME",
            help="what it is known by (default: its folder)",
        )
        command.add_argument(
            "--corrected",
            action="store_true",
            help="add only what this delivery lacked before",
        )
    for command, default in (
        (import_parser, ["checks"]),
        (merge_parser, ["checks"]),
        (add_command("school", _school, "files", "calls", "folder"), ["checks"]),
        (
            add_command("export-school", _export_school, "tables", "files"),
            list(SOURCES),
        ),
    ):
        help_text = (
            f"sources whose files have the id column (default: {' '.join(default)})"
        )
        command.add_argument(
            "--with-ids",
            nargs="*",
            choices=SOURCES,
            default=default,
            metavar="SOURCE",
            help=help_text,
        )
    add_command("close-reviews", _close_reviews, "tables", "calls", "store")
    add_command("folders", _folders, "store")
    sql_parser = add_command("sql", _sql, "tables", "statement")
    sql_parser.add_argument(
        "--reports",
        nargs="+",
        choices=QUERIES,
        default=[],
        metavar="NAME",
        help="reports to be views",
    )
    return parser
