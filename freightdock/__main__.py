"""CLI entry point for ``python -m freightdock`` and ``spark-submit``."""

from freightdock.cli import main

raise SystemExit(main())
