"""Command-line interface for the corpus jobs: ``python -m feedgauge.llm <job> <data_dir> [options]``."""

from feedgauge.cli import main
from feedgauge.jobs import discover_jobs
from feedgauge.llm import jobs

if __name__ == "__main__":
    main(areas={"corpus": discover_jobs(jobs)})
