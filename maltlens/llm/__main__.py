"""Entry point for `python -m maltlens.llm` and for spark-submit."""

from maltlens.llm.cli import main

if __name__ == "__main__":
    main()
