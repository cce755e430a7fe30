"""Entry point for ``python -m flowguard`` and ``spark-submit``."""

import sys

from flowguard.cli import main

if __name__ == "__main__":
    sys.exit(main())
