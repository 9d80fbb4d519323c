"""Command-line entry point for the corpus jobs: ``python -m relval.llm JOB SOURCE_DIR [options]``."""

from relval.cli import main
from relval.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
