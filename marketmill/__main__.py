"""Entry point for ``python -m marketmill`` and ``spark-submit``."""

import sys

from marketmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
