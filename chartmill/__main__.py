"""Entry point for `python -m chartmill` and for `spark-submit`."""

import sys

from chartmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
