"""CLI entry point for ``python -m corridora`` and ``spark-submit``."""

import sys

from corridora.cli import main

if __name__ == "__main__":
    sys.exit(main())
