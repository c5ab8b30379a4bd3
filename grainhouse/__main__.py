"""Entry point for ``python -m grainhouse`` and for ``spark-submit``."""

import sys

from grainhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
