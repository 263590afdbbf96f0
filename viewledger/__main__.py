"""Entry point for `python -m viewledger` and for spark-submit."""

import sys

from viewledger.cli import main

sys.exit(main())
