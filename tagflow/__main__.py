"""Entry point for `python -m tagflow`."""

import sys

from tagflow.cli import main

sys.exit(main())
