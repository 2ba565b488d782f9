"""``python -m flowmill``: run one job and write its result (see :mod:`flowmill.cli`)."""

import sys

from flowmill.cli import main

sys.exit(main())
