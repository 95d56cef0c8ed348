"""Entry point for ``python -m yardmart`` and for ``spark-submit``."""

import sys

from yardmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
