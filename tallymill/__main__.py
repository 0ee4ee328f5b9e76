"""CLI entry point for ``python -m tallymill``."""

from tallymill.cli import main

if __name__ == "__main__":
    main()
