"""Entry point for ``python -m crashlens`` and ``spark-submit``."""

from crashlens.cli import main

raise SystemExit(main())
