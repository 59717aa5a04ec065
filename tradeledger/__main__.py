"""CLI entry point for ``python -m tradeledger``."""

from tradeledger.cli import main

if __name__ == "__main__":
    main()
