"""CLI entry point. Run `python -m sectorsift`, or pass this file to `spark-submit`."""

from sectorsift.cli import main

if __name__ == "__main__":
    main()
