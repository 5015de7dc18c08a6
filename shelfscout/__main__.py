"""Entry point for ``python -m shelfscout`` and ``spark-submit``."""

import sys

from shelfscout.cli import main

sys.exit(main())
