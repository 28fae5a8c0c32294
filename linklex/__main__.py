"""Entry point for ``python -m linklex`` and for ``spark-submit``."""

import sys

from linklex.cli import main

if __name__ == "__main__":
    sys.exit(main())
