"""The command line: ``python -m newsdesk <command> --help`` describes each command."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from newsdesk.functions.dates import DAY_FORMAT
from newsdesk.jobs import checks, intake, repair
from newsdesk.jobs.dashboard import sort_for_display, report
from newsdesk.jobs.etl import run_etl
from newsdesk.jobs.incremental import IncrementalLoader
from newsdesk.jobs.releases import WarehouseReleases
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.scorers import make_nltk_scorer, compare_scorers
from newsdesk.operators.selection import has_rows
from newsdesk.operators.sentiment import apply_text_scorer
from newsdesk.plans import (
    dashboard,
    estimates,
    learning,
    loading,
    mood,
    scoring,
    searches,
    terms,
    upkeep,
    vocabulary,
    volume,
)
from newsdesk.session import build_session
from newsdesk.sources.database import DatabaseWarehouse
from newsdesk.sources.jsonl import read_jsonl, stream_lines
from newsdesk.sources.tables import write_table
from newsdesk.sources.warehouse import ParquetWarehouse, Warehouse
from newsdesk.sources.word_lists import load_lexicon, load_rule_words, load_stopwords
from newsdesk.streaming.loading import StreamingCategoryStats

_PLAN_MODULES = (
    dashboard,
    estimates,
    learning,
    loading,
    mood,
    scoring,
    searches,
    terms,
    upkeep,
    vocabulary,
    volume,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``(spark, data_dir)`` in ``newsdesk.plans``, by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _dictionary(spark: SparkSession, args: argparse.Namespace) -> SentimentDictionary:
    rule_words = load_rule_words(spark, args.rule_words) if args.rule_words else None
    return SentimentDictionary(load_lexicon(spark, args.lexicon), rule_words)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        options = (
            json.loads(Path(args.jdbc_options).read_text())
            if args.jdbc_options
            else None
        )
        return DatabaseWarehouse(spark, args.warehouse, options)
    if args.releases:
        return WarehouseReleases(spark, args.warehouse).current()
    return ParquetWarehouse(spark, args.warehouse)


def _write_or_show(result: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.output:
        write_table(result, args.output, name)
    elif has_rows(result):
        print(name)
        result.show(truncate=60)
    else:
        print(f"{name}: no data")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the warehouse from JSON Lines files."""

    def load_into(warehouse: Warehouse) -> None:
        job = (spark, args.source, _dictionary(spark, args), warehouse)
        if args.quarantine:
            print(
                *intake.run_tolerant_etl(
                    *job, args.quarantine, args.export, args.date_formats
                )
            )
        else:
            print(run_etl(*job, args.export, args.date_formats))

    if args.releases:
        with WarehouseReleases(spark, args.warehouse).draft() as draft:
            load_into(draft)
    else:
        load_into(_warehouse(spark, args))


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add one named batch of JSON Lines files to a Parquet warehouse."""
    loader = IncrementalLoader(
        ParquetWarehouse(spark, args.warehouse), _dictionary(spark, args)
    )
    loader.load(args.batch, read_jsonl(spark, args.source), args.date_formats)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload one year of a Parquet warehouse, accepting all known date forms."""
    warehouse = ParquetWarehouse(spark, args.warehouse)
    records = read_jsonl(spark, args.source)
    repair.backfill_year(records, _dictionary(spark, args), warehouse, args.year)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep live counts per category of the JSON Lines files that arrive in a folder."""
    job = StreamingCategoryStats(spark, args.target, _dictionary(spark, args))
    job.start(stream_lines(spark, args.source), args.every).awaitTermination()


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the row counts and largest categories, and fail if the tables disagree."""
    warehouse = _warehouse(spark, args)
    _write_or_show(checks.load_check(warehouse), "load_check", args)
    checks.require_agreement(warehouse)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the dashboard's five questions."""
    stopwords = load_stopwords(spark, args.stopwords)
    panels = report(
        _warehouse(spark, args), stopwords, args.categories, args.resolution
    )
    for name, panel in panels.items():
        _write_or_show(sort_for_display(name, panel), name, args)


def _parity(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the headlines that NLTK scores differently; it must be installed on the executors."""
    theirs = partial(apply_text_scorer, make_scorer=make_nltk_scorer())
    records = read_jsonl(spark, args.source)
    _write_or_show(
        compare_scorers(records, _dictionary(spark, args), theirs), "parity", args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.name, args)


def _build_parser() -> argparse.ArgumentParser:
    scores = argparse.ArgumentParser(add_help=False)
    scores.add_argument("source", help="a JSON Lines file, or a folder of them")
    scores.add_argument(
        "--lexicon", required=True, help="tab-separated tokens and valences"
    )
    scores.add_argument(
        "--rule-words", help="tab-separated phrases, kinds and idiom valences"
    )

    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument(
        "--date-formats",
        nargs="+",
        default=[DAY_FORMAT],
        help=f"only {DAY_FORMAT} by default",
    )

    anywhere = argparse.ArgumentParser(add_help=False)
    anywhere.add_argument(
        "warehouse", help="a folder for Parquet tables, or a JDBC URL"
    )
    anywhere.add_argument(
        "--jdbc-options", help="a JSON file with the user, password and the like"
    )
    anywhere.add_argument(
        "--releases",
        action="store_true",
        help="the folder holds atomically published versions",
    )

    answers = argparse.ArgumentParser(add_help=False)
    answers.add_argument(
        "--output", help="write Parquet tables here instead of showing some rows"
    )

    parser = argparse.ArgumentParser(
        prog="newsdesk", description="News analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run)
        return added

    load = command(_load, scores, dated, anywhere)
    load.add_argument("--export", help="a folder for the category ranking")
    load.add_argument(
        "--quarantine", help="set bad lines aside here instead of failing"
    )

    append = command(_append, scores, dated)
    append.add_argument("warehouse")
    append.add_argument(
        "--batch", required=True, help="the batch's name; a repeat is ignored"
    )

    backfill = command(_backfill, scores)
    backfill.add_argument("warehouse")
    backfill.add_argument("--year", type=int, required=True)

    watch = command(_watch, scores)
    watch.add_argument(
        "target", help="a folder for the counts, the quarantine and the progress"
    )
    watch.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )

    command(_check, anywhere, answers)

    panels = command(_report, anywhere, answers)
    panels.add_argument("--categories", nargs="*", help="all of them by default")
    panels.add_argument("--resolution", choices=["day", "month", "year"], default="day")
    panels.add_argument(
        "--stopwords", help="one word per line; Spark's English list by default"
    )

    command(_parity, scores, answers)

    query = command(_query, answers)
    queries = discover_queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:" + "".join(
        f"\n  {name}\n      {run.__doc__.splitlines()[0]}"
        for name, run in sorted(queries.items())
    )
    query.add_argument(
        "name", choices=list(queries), metavar="name", help="a query listed below"
    )
    query.add_argument("data_dir", help="the folder with the input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "releases", False) and args.warehouse.startswith("jdbc:"):
        parser.error("--releases needs a folder, not a database")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("newsdesk").setLevel(logging.INFO)
    args.run(build_session(), args)
