"""CLI entry point for ``python -m standledger`` and ``spark-submit``."""

import sys

from standledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
