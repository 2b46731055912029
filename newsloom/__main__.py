"""Run one job: ``python -m newsloom JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from typing import Any

from newsloom.jobs import JOBS
from newsloom.operators.blending import COMPONENTS, Weights
from newsloom.operators.factors import ALSSettings
from newsloom.plans.settings import Settings
from newsloom.runtime import OUTPUT_DIR_KEY
from newsloom.session import default_settings, session_builder
from newsloom.sources.outputs import Table


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="newsloom",
        description="Run one job and store its result as Parquet in OUTPUT_DIR/results/JOB.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder of the input tables or text files",
    )
    parser.add_argument(
        "output_dir",
        metavar="OUTPUT_DIR",
        help="the folder for tables, models and reports",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    options = parser.add_argument_group(
        "choices, for the jobs that they concern", argument_default=argparse.SUPPRESS
    )
    options.add_argument("--k", type=int, help="the length of each list")
    options.add_argument(
        "--cutoffs",
        type=int,
        nargs="+",
        metavar="K",
        help="the cutoffs of the ranking metrics",
    )
    options.add_argument(
        "--weights",
        type=float,
        nargs=4,
        metavar=COMPONENTS,
        help="the blend, scaled to a sum of 1",
    )
    options.add_argument(
        "--buckets", type=int, help="the hash buckets of the text model"
    )
    options.add_argument(
        "--train-share",
        type=float,
        help="the share of interactions that the factor model sees",
    )
    options.add_argument("--rank", type=int, help="the factors per user and article")
    options.add_argument(
        "--iterations", type=int, help="the sweeps of the factor model"
    )
    options.add_argument(
        "--reg", type=float, help="the regularisation of the factor model"
    )
    options.add_argument(
        "--seed", type=int, help="the seed of the split and of the starting factors"
    )
    options.add_argument(
        "--models", nargs="+", metavar="MODEL", help="the recommenders to answer with"
    )
    options.add_argument(
        "--tunings", nargs="+", metavar="TUNING", help="the saved weights to serve with"
    )
    return parser


def _get_job_kwargs(cli_args: dict[str, Any]) -> dict[str, Any]:
    """Convert parsed command-line options to keyword arguments for the job."""

    def get_overrides(settings_cls: type) -> dict[str, Any]:
        return {
            field.name: cli_args[field.name]
            for field in fields(settings_cls)
            if field.name in cli_args
        }

    job_kwargs = {
        name: cli_args[name] for name in ("models", "tunings") if name in cli_args
    }
    settings_kwargs = get_overrides(Settings)
    als_kwargs = get_overrides(ALSSettings)
    if "weights" in settings_kwargs:
        settings_kwargs["weights"] = Weights(*settings_kwargs["weights"]).normalized()
    if settings_kwargs or als_kwargs:
        job_kwargs["settings"] = Settings(
            **settings_kwargs, factors=ALSSettings(**als_kwargs)
        )
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, write its result and print the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, job_kwargs = JOBS[args.job], _get_job_kwargs(vars(args))
    job_params = inspect.signature(job).parameters
    if unsupported := job_kwargs.keys() - job_params.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = args.output_dir
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)

    spark = session_builder(f"newsloom {args.job}").getOrCreate()
    results = Table(spark, f"{args.output_dir}/results/{args.job}")
    # Even a job with no other output may need to quarantine malformed input lines.
    with default_settings(spark, {OUTPUT_DIR_KEY: args.output_dir}):
        results.replace(job(spark, args.data_dir, **job_kwargs)).show(args.show)
    print(f"Result stored in {results.current()}")


if __name__ == "__main__":
    main()
