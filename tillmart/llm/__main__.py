"""Command-line entry point for the corpus operators: ``python -m tillmart.llm``."""

import sys

from tillmart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
