"""CLI entry point for `python -m cardsieve` and `spark-submit cardsieve/__main__.py`."""

from cardsieve.cli import main

if __name__ == "__main__":
    main()
