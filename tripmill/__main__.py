"""CLI entry point for `python -m tripmill` and `spark-submit`."""

from tripmill.cli import main

if __name__ == "__main__":
    main()
