"""Command-line interface for running the scoring pipeline, importing exports or running a single job by name."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from walletlens.clustering.settings import DEFAULT_SETTINGS, ModelSettings
from walletlens.domain import NUM_CLUSTERS
from walletlens.functions.scores import ProxyWeights
from walletlens.operators.bands import BAND_ORDERS
from walletlens.plans import (
    behaviour,
    density,
    diagnostics,
    features,
    ingest,
    models,
    run,
    segments,
    streams,
    upkeep,
)
from walletlens.session import build_session
from walletlens.sources.exports import import_export
from walletlens.sources.stored import SnapshotTable

_BAR_WIDTH = 50


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for module in (
            run,
            ingest,
            features,
            segments,
            models,
            density,
            behaviour,
            diagnostics,
            upkeep,
            streams,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("model settings")
    group.add_argument("--clusters", type=int, help="for K-Means and the mixture")
    group.add_argument("--seed", type=int, help="for K-Means and the mixture")
    group.add_argument("--starts", type=int, help="for K-Means")
    group.add_argument(
        "--radius",
        dest="radii",
        type=float,
        nargs="+",
        help="for DBSCAN, or several to choose from",
    )
    group.add_argument(
        "--noise-limit",
        type=float,
        help="take the smallest radius with at most this share of noise",
    )
    group.add_argument(
        "--min-wallets",
        type=int,
        help="within the radius of a core wallet, itself included",
    )
    group.add_argument(
        "--weights",
        type=float,
        nargs=3,
        metavar=("REPAY", "LIQUIDATION", "USD_PER_POINT"),
    )


def _settings(args: argparse.Namespace, defaults: ModelSettings) -> ModelSettings:
    overrides = {
        field.name: getattr(args, field.name) for field in fields(ModelSettings)
    }
    if args.weights:
        overrides["weights"] = ProxyWeights(*args.weights)
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="walletlens", description="Credit scores for lending-protocol wallets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    score_parser = subparsers.add_parser(
        "score", help="score the wallets of JSON exports by all three algorithms"
    )
    score_parser.add_argument(
        "inputs", nargs="+", help="JSON files, folders or glob patterns"
    )
    score_parser.add_argument(
        "--output", required=True, help="folder for the CSV outputs"
    )
    score_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="count recency up to this UTC time (default: now)",
    )
    score_parser.add_argument("--band-order", choices=BAND_ORDERS, default="first_seen")
    score_parser.add_argument(
        "--strict", action="store_true", help="fail if any file is rejected"
    )
    _add_model_options(score_parser)
    score_parser.set_defaults(clusters=NUM_CLUSTERS)

    import_parser = subparsers.add_parser(
        "import", help="store the records of JSON exports as a typed table"
    )
    import_parser.add_argument(
        "inputs", nargs="+", help="JSON files, folders or glob patterns"
    )
    import_parser.add_argument(
        "--output",
        required=True,
        help="folder for the table and the report of rejected files",
    )
    import_parser.add_argument(
        "--strict", action="store_true", help="fail if any file is rejected"
    )

    job_parser = subparsers.add_parser("job", help="run one job over a data folder")
    job_parser.add_argument(
        "name",
        choices=available_jobs(),
        metavar="name",
        help="one of those that `jobs` lists",
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output",
        help="folder for the job's tables and its result (default: show the first rows)",
    )
    job_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="for jobs that count recency"
    )
    _add_model_options(job_parser)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _run_scoring(spark: SparkSession, args: argparse.Namespace) -> None:
    result = run.run_scoring(
        spark,
        args.inputs,
        args.output,
        args.as_of,
        args.clusters,
        args.band_order,
        args.strict,
        _settings(args, DEFAULT_SETTINGS),
    )
    result.preview.show(truncate=False)
    bins = result.histogram.collect()
    max_count = max(1, *(row.num_wallets_closed for row in bins))
    print("K-Means scores")
    for row in bins:
        bar = "#" * (_BAR_WIDTH * row.num_wallets_closed // max_count)
        print(f"{row.score_range:>9} {bar:<{_BAR_WIDTH}} {row.num_wallets_closed}")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = available_jobs()[args.name]
    parameters = inspect.signature(job).parameters
    cli_options = {
        "output_dir": args.output,
        "as_of": args.as_of,
        "num_clusters": args.clusters,
    }
    job_kwargs = {
        name: value
        for name, value in cli_options.items()
        if value is not None and name in parameters
    }
    if "settings" in parameters:
        job_kwargs["settings"] = _settings(args, parameters["settings"].default)
    elif (
        _settings(args, DEFAULT_SETTINGS) != DEFAULT_SETTINGS
        or args.clusters is not None
    ):
        raise SystemExit(f"{args.name} takes no model settings")
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        SnapshotTable(spark, f"{args.output}/results/{args.name}").replace(result_df)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in available_jobs().items():
            print(f"{name:<29} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "score":
        _run_scoring(build_session(), args)
    elif args.command == "import":
        import_export(build_session(), args.inputs, args.output, args.strict)
    else:
        _run_job(build_session(), args)
