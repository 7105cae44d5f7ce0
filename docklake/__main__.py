"""CLI entry point. Run with ``python -m docklake``, or pass this file to ``spark-submit``."""

import sys

from docklake.cli import main

if __name__ == "__main__":
    sys.exit(main())
