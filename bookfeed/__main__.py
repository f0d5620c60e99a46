"""Entry point for ``python -m bookfeed`` and ``spark-submit``."""

import sys

from bookfeed.cli import main

if __name__ == "__main__":
    sys.exit(main())
