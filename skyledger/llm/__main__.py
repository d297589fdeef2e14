"""CLI entry point for the corpus queries: ``python -m skyledger.llm <query> <data_dir> [options]``."""

import sys

from skyledger.catalogue import discover_jobs
from skyledger.cli import main
from skyledger.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(queries)))
