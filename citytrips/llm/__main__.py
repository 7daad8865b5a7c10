"""CLI for the text processing jobs: ``python -m citytrips.llm JOB --data DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from citytrips.llm import queries
from citytrips.session import build_session

JOBS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.lines_without_templates,
    queries.near_duplicate_groups,
    queries.bytes_without_repeats,
    queries.words_without_repeats,
    queries.benchmark_leaks,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or preview its result."""
    parser = argparse.ArgumentParser(
        "citytrips.llm", description="Jobs on training text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--output", help="new Parquet folder, instead of a preview"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result_df = options.job(build_session(options.job.__name__), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
