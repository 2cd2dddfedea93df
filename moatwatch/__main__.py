"""CLI entry point for ``python -m moatwatch`` and ``spark-submit``."""

import sys

from moatwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
