"""Command-line interface for the corpus operators: ``python -m reelrank.llm JOB --data-dir FOLDER [options]``."""

from collections.abc import Sequence

from reelrank import cli
from reelrank.llm import queries

JOBS = cli.discover_jobs(queries)


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(
        argv,
        JOBS,
        "reelrank.llm",
        "Text preparation for language-model training on Spark.",
    )


if __name__ == "__main__":
    main()
