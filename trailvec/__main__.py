"""CLI entry point: run `python -m trailvec`, or pass this file to `spark-submit`."""

from trailvec.cli import main

if __name__ == "__main__":
    main()
