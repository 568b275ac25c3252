"""Run a corpus report from the command line."""

from orderflow.catalog import discover_jobs
from orderflow.cli import main
from orderflow.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs([queries]))
