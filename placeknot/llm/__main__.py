"""Run a corpus job from the command line or through spark-submit, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from placeknot.llm import jobs
from placeknot.session import build_session

JOBS = (
    jobs.document_languages,
    jobs.toxicity_scores,
    jobs.secret_report,
    jobs.rule_verdicts,
    jobs.duplicate_classes,
    jobs.deduplicated_texts,
    jobs.token_totals,
    jobs.quality_scores,
    jobs.benchmark_leaks,
    jobs.packing_manifest,
    jobs.collapsed_texts,
    jobs.token_file_checksums,
    jobs.dataset_manifest,
    jobs.verified_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="placeknot.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "input_dir", help="the folder that holds documents.parquet"
        )
        job_parser.add_argument("result_dir", help="a new folder for the result")
        for parameter in list(inspect.signature(job).parameters)[2:]:
            job_parser.add_argument(f"--{parameter.replace('_', '-')}")
        job_parser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    job(build_session(), **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()
