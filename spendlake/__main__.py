"""``python -m spendlake ...`` runs the command line (see ``spendlake.cli``)."""

import sys

from spendlake.cli import main

sys.exit(main())
