"""Run one of the text jobs from the command line."""

from hammerlot.cli import discover_jobs, main
from hammerlot.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
