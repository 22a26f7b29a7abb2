"""Cross-validate or fit a model on rating text, or run one of the ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.model import Penalty
from factorloom.plans import (
    evaluation,
    ingest,
    preparation,
    serving,
    steps,
    streams,
    training,
    tuning,
)
from factorloom.session import build_session
from factorloom.sources.model_store import FORMATS
from factorloom.training import workflows
from factorloom.training.descent import SCALING_MODES, Options

JOB_MODULES = (
    ingest,
    preparation,
    steps,
    training,
    tuning,
    evaluation,
    serving,
    streams,
)

# Help text for the numeric ``Options`` fields, each exposed as a flag of the same name.
OPTION_HELP = {
    "rank": "length of each vector",
    "gain": "size of the first step",
    "power": "step t has size gain / t**power",
    "epsilon": "stop once the objective changes by this much or less",
    "max_iter": "stop after this many iterations at the latest",
    "seed": "fixes the random starting vectors",
    "save_every": "iterations between saves to shared storage",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using ``spark`` if given or a session with the recommended config."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("factorloom").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    args.action(
        spark or build_session(dict(pair.split("=", 1) for pair in args.conf)), args
    )


def _cross_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    job_args = args.folder, args.n_folds, _build_options(args), args.rejects
    workflows.cross_validate_text(spark, *job_args).summary().show(
        args.n_folds, truncate=False
    )


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    job_args = args.path, args.prefix, _build_options(args), args.rejects
    run = workflows.fit_text(spark, *job_args, file_format=args.format).run
    rmse = run.history[-1].test_rmse
    print(
        f"{run.stop.reason} after {run.stop.steps} steps; training RMSE before the last: {rmse}"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    if args.out_dir and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} keeps no files of its own; use --result to save its rows"
        )
    result_df = job(
        spark, args.data_dir, **({"out_dir": args.out_dir} if args.out_dir else {})
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _build_options(args: argparse.Namespace) -> Options:
    numeric_options = {name: getattr(args, name) for name in OPTION_HELP}
    penalty = Penalty(args.user_penalty, args.item_penalty)
    return Options(penalty=penalty, scaling=args.scaling, **numeric_options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("factorloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--conf", action="append", default=[], help="Spark setting KEY=VALUE"
        )
        subparser.add_argument(
            "--quiet", action="store_true", help="do not log training progress"
        )
        return subparser

    cv_parser = add_command(
        "cross-validate", _cross_validate, "estimate the error on unseen ratings"
    )
    cv_parser.add_argument(
        "folder", help="holds user,item,rating text as fold0, fold1 and so on"
    )
    cv_parser.add_argument("n_folds", type=int, help="how many of those folds to use")
    _add_training_flags(cv_parser)

    fit_parser = add_command("fit", _fit, "train on all ratings and save the model")
    fit_parser.add_argument(
        "path", help="a file, folder or pattern of user,item,rating text"
    )
    fit_parser.add_argument(
        "prefix", help="the vectors go to <prefix>_U and <prefix>_V"
    )
    fit_parser.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    _add_training_flags(fit_parser)

    run_parser = add_command("run", _run, "run a ready-made job on a data folder")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run_parser.add_argument("data_dir", help="holds each table as <name>.parquet")
    run_parser.add_argument(
        "--out-dir", help="where the job keeps its models, tables and progress"
    )
    run_parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser


def _add_training_flags(parser: argparse.ArgumentParser) -> None:
    for name, help_text in OPTION_HELP.items():
        flag = f"--{name.replace('_', '-')}"
        default = getattr(Options(), name)
        parser.add_argument(
            flag, type=type(default), default=default, help=f"{help_text} ({default})"
        )
    for side in ("user", "item"):
        help_text = f"weight of the squared lengths of the {side} vectors (0)"
        parser.add_argument(
            f"--{side}-penalty", type=float, default=0.0, help=help_text
        )
    help_text = (
        "'busiest' caps the gain for the busiest id, 'own' scales each id's step (none)"
    )
    parser.add_argument(
        "--scaling", choices=SCALING_MODES, default=Options().scaling, help=help_text
    )
    parser.add_argument(
        "--rejects", help="set bad lines aside here; otherwise they fail the job"
    )
