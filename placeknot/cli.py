"""Run a job from the command line or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from placeknot.jobs import discover_jobs
from placeknot.plans.storing import DELIVERY_CUTS
from placeknot.session import build_session
from placeknot.sources.inputs import InputError
from placeknot.sources.outputs import Outputs
from placeknot.sources.selection import PlaceSelection

_SELECTION_OPTIONS = (
    *PlaceSelection.attributes(),
    "only_linked",
    "only_unlinked",
    "shard",
)

# Job-specific parameters exposed as command-line options.
_JOB_OPTIONS = {
    "reuse_tables": {
        "action": "store_true",
        "help": "post-process the stored tables without searching again",
    },
    "edited_dir": {"help": "the folder that holds the edited places"},
    "romanize": {
        "action": "store_true",
        "help": "score names in other scripts in their Latin spelling",
    },
    "catalog": {
        "metavar": "NAME",
        "help": "the database that the run's tables and views become",
    },
    "cuts": {
        "nargs": "*",
        "default": DELIVERY_CUTS,
        "metavar": "TIME",
        "help": "when each further delivery begins",
    },
    "deliveries": {
        "nargs": "+",
        "default": (),
        "metavar": "PATH",
        "help": "one input per worker, inside input_dir",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="placeknot", description="Link a gazetteer to a knowledge graph."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("placeknot").setLevel(logging.INFO)
    try:
        _run_job(jobs[args.job], args)
    except InputError as error:
        parser.exit(1, f"placeknot: {error}\n")


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("input_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--output-dir",
        help="where the job's tables go, and its result under results/JOB",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    for name, option_kwargs in _JOB_OPTIONS.items():
        if _accepts_parameter(job, name):
            parser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)
    if _accepts_parameter(job, "selection"):
        filters = parser.add_argument_group("places to work on")
        for attribute in PlaceSelection.attributes():
            filters.add_argument(
                f"--{attribute.replace('_', '-')}", default="", metavar="VALUE"
            )
        filters.add_argument("--only-linked", action="store_true")
        filters.add_argument("--only-unlinked", action="store_true")
        filters.add_argument("--shard", type=int)


def _run_job(job: Callable, args: argparse.Namespace) -> None:
    spark = build_session()
    job_kwargs = {
        name: getattr(args, name)
        for name in ("output_dir", *_JOB_OPTIONS)
        if _accepts_parameter(job, name)
    }
    if _accepts_parameter(job, "selection"):
        job_kwargs["selection"] = PlaceSelection(
            **{name: getattr(args, name) for name in _SELECTION_OPTIONS}
        )
    result = job(spark, args.input_dir, **job_kwargs)
    if args.output_dir:
        result = Outputs(spark, args.output_dir).table(f"results/{args.job}", result)
    if args.show:
        result.show(args.show, truncate=40)
