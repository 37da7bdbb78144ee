"""CLI entry point for ``python -m starloom``."""

from starloom.cli import main

raise SystemExit(main())
