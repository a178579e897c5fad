"""Entry point for ``python -m cohortspark`` and ``spark-submit``."""

import sys

from cohortspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
