"""CLI entry point for the corpus jobs: ``python -m tillsight.llm NAME FOLDER [options]``."""

import sys

from tillsight.catalog import public_functions
from tillsight.cli import main
from tillsight.llm import queries

if __name__ == "__main__":
    sys.exit(main(queries=public_functions(queries)))
