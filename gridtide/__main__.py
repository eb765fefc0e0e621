"""Entry point for ``python -m gridtide`` and for ``spark-submit``."""

import sys

from gridtide.cli import main

sys.exit(main())
