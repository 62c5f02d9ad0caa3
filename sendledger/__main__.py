"""Entry point for ``python -m sendledger`` and for ``spark-submit``."""

import sys

from sendledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
