"""Entry point for ``python -m reelcart`` and ``spark-submit``."""

import sys

from reelcart.cli import main

if __name__ == "__main__":
    sys.exit(main())
