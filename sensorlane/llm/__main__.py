"""Command-line interface for the corpus jobs. Run ``python -m sensorlane.llm``, or ``spark-submit`` with this file."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sensorlane.llm.jobs import JOBS
from sensorlane.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="sensorlane.llm",
        description="Prepare training data for language models.",
        epilog="\n".join(
            f"{name:28}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, embeddings and pages",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as KEY=VALUE"
    )
    arguments = parser.parse_args(argv)
    spark = create_session(
        arguments.job, dict(setting.split("=", 1) for setting in arguments.conf)
    )
    jobs[arguments.job](spark, arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
