"""The entry point for ``python -m tillmart`` and for ``spark-submit``."""

import sys

from tillmart.cli import main

sys.exit(main())
