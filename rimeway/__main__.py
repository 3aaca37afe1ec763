"""Entry point for `python -m rimeway` and `spark-submit`."""

import sys

from rimeway.cli import main

sys.exit(main())
