"""Entry point for ``python -m shelfmetrics`` and ``spark-submit``."""

import sys

from shelfmetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
