"""CLI entry point for python -m spindrift and spark-submit."""

from spindrift.cli.main import main

if __name__ == "__main__":
    main()
