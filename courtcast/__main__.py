"""CLI entry point for `python -m courtcast` and `spark-submit`."""

from courtcast.cli import main

if __name__ == "__main__":
    main()
