"""Run one text job over a folder of tables. Writes rows to OUTPUT/result and any extra files to OUTPUT/files."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seriesmill.llm import jobs
from seriesmill.runtime import save

JOBS = (
    jobs.license_report,
    jobs.export_token_ids,
    jobs.quality_scores,
    jobs.chat_texts,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.packed_documents,
    jobs.url_verdicts,
    jobs.secret_report,
    jobs.contamination_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job in the active Spark session, or in a new one."""
    parser = ArgumentParser(prog="seriesmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("tables", metavar="TABLES")
        subparser.add_argument("output", metavar="OUTPUT")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_kwargs = (
        {"output": f"{args.output}/files"}
        if "output" in inspect.signature(args.job).parameters
        else {}
    )
    save(
        args.job(SparkSession.builder.getOrCreate(), args.tables, **job_kwargs),
        f"{args.output}/result",
    )


if __name__ == "__main__":
    main()
