"""Entry point for `python -m millwright`."""

import sys

from millwright.cli import main

sys.exit(main())
