"""CLI entry point for ``python -m tillmart`` and ``spark-submit``."""

import sys

from tillmart.cli import main

sys.exit(main())
