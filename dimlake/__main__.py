"""Run with ``python -m dimlake``, or pass this file to ``spark-submit``."""

import sys

from dimlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
