"""Entry point for `python -m maltlens` and for `spark-submit`."""

from maltlens.cli import main

if __name__ == "__main__":
    main()
