"""Command-line interface. Run ``python -m riskloom COMMAND``, or pass the package's ``__main__`` to spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import plans
from riskloom.models.boosting import TreeSettings
from riskloom.models.training import MAX_ROUNDS
from riskloom.operators.metrics import EARLY_STOPPING_ROUNDS
from riskloom.operators.sampling import SEED, TEST_FRACTION
from riskloom.plans.scoring import score_request_files, score_requests
from riskloom.plans.tree_training import (
    serve_trees,
    train_default_model,
    train_default_model_from_csv,
)
from riskloom.session import build_session
from riskloom.sources.artifacts import read_linear_model
from riskloom.sources.requests import REQUEST_FORMATS, read_request_stream
from riskloom.sources.tables import write_table
from riskloom.streaming.scoring import start_scoring


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by the ``riskloom.plans`` modules, keyed by name."""
    module_names = (
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    )
    modules = map(importlib.import_module, module_names)
    return {
        job: getattr(module, job)
        for module in modules
        for job in getattr(module, "__all__", ())
    }


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    train_fn = train_default_model_from_csv if args.deliveries else train_default_model
    settings = TreeSettings(
        args.learning_rate, args.max_depth, args.row_sample, args.column_sample
    )
    train_kwargs = {
        "max_rounds": args.max_trees,
        "patience": args.patience,
        "progress_dir": args.progress,
    }
    train_fn(
        spark,
        args.data,
        args.output,
        args.seed,
        args.holdout_share,
        settings=settings,
        **train_kwargs,
    )


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    score_request_files(spark, args.requests, args.model, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    score_requests(spark, args.requests, args.model, args.output, args.format)


def _score_trees(spark: SparkSession, args: argparse.Namespace) -> None:
    serve_trees(
        spark, args.requests, args.model, args.history, args.output, args.format
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    requests_df = read_request_stream(
        spark, args.requests, args.format, args.batch_bytes
    )
    start_scoring(
        requests_df, read_linear_model(spark, args.model), args.output, args.every
    ).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = find_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    if args.model and "model_dir" not in job_params:
        raise SystemExit(f"{args.job} does not use a saved model")
    dir_kwargs = {"output_dir": args.output, "model_dir": args.model}
    result_df = job(
        spark,
        args.data,
        **{name: path for name, path in dir_kwargs.items() if name in job_params},
    )
    write_table(result_df, args.output, args.job)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' accepts")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(action=handler)
        return subparser

    train = add_command(
        "train", _train, "train and save the boosted-tree default model"
    )
    score = add_command("score", _score, "score requests with the logistic model")
    answer = add_command(
        "answer",
        _answer,
        "answer every line of JSON Lines files with a score or its errors",
    )
    score_trees = add_command(
        "score-trees", _score_trees, "score requests with a trained tree model"
    )
    stream = add_command(
        "stream", _stream, "score request files with the logistic model as they arrive"
    )
    run = add_command("run", _run, "run any job and write its result as JOB.parquet")

    for subparser in (train, run):
        subparser.add_argument("--data", required=True, help="folder of input tables")
    for subparser in (score, answer, score_trees, stream):
        subparser.add_argument(
            "--requests", required=True, help="file or folder of requests"
        )
        subparser.add_argument("--model", required=True, help="folder of model files")
    for subparser in (score, score_trees, stream):
        subparser.add_argument("--format", choices=REQUEST_FORMATS, default="parquet")
    train.add_argument(
        "--deliveries",
        action="store_true",
        help="read raw CSV deliveries, whose ids may repeat",
    )
    train.add_argument("--seed", type=int, default=SEED)
    train.add_argument("--holdout-share", type=float, default=TEST_FRACTION)
    train.add_argument("--row-sample", type=float, default=TreeSettings.row_sample)
    train.add_argument(
        "--column-sample", type=float, default=TreeSettings.column_sample
    )
    train.add_argument(
        "--learning-rate", type=float, default=TreeSettings.learning_rate
    )
    train.add_argument("--max-depth", type=int, default=TreeSettings.max_depth)
    train.add_argument("--max-trees", type=int, default=MAX_ROUNDS)
    train.add_argument(
        "--patience",
        type=int,
        default=EARLY_STOPPING_ROUNDS,
        help="trees without a better AUC",
    )
    train.add_argument(
        "--progress", help="folder in which a stopped run is saved and resumed"
    )
    score_trees.add_argument(
        "--history", required=True, help="folder of the five history tables"
    )
    stream.add_argument(
        "--every",
        help="keep running, for example '30 seconds'; default: drain and stop",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="most file bytes per batch; default: 32 MiB per core",
    )
    run.add_argument("--model", help="folder of model files; default: the data folder")
    run.add_argument("job", choices=find_jobs(), metavar="JOB")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
