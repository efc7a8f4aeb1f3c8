"""CLI entry point for `python -m chainmood` and spark-submit."""

from chainmood.cli import main

if __name__ == "__main__":
    main()
