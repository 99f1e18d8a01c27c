"""CLI entry point: ``python -m riskloom.llm jobs.JOB DATA_DIR [NAME=VALUE ...]``."""

from riskloom.__main__ import main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
