"""Entry point for ``python -m rentmill`` and for ``spark-submit``."""

import sys

from rentmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
