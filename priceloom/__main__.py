"""CLI entry point for `python -m priceloom` and `spark-submit`."""

from priceloom.cli import main

if __name__ == "__main__":
    main()
