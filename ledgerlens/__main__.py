"""Entry point for running the batch jobs with ``python -m ledgerlens`` or ``spark-submit``."""

from ledgerlens.cli import main

raise SystemExit(main())
