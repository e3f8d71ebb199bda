"""The command line: run one operator's job on a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from feedstats.llm import jobs
from feedstats.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_archive,
        jobs.url_verdicts,
        jobs.page_texts,
        jobs.document_languages,
        jobs.document_quality,
        jobs.near_duplicate_groups,
        jobs.repeated_passage_removals,
        jobs.benchmark_leaks,
        jobs.document_token_counts,
        jobs.packed_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="feedstats.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:27}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, else local"
    )
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(options.master), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
