"""Run a corpus job from the command line."""

import sys

from careerlake import catalog, cli
from careerlake.llm import jobs
from careerlake.llm.corpus import TABLES

if __name__ == "__main__":
    sys.exit(cli.main(jobs=catalog.discover_jobs(jobs), tables=TABLES))
