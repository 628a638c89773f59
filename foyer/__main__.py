"""Entry point for `python -m foyer` and for spark-submit."""

from foyer.cli import main

if __name__ == "__main__":
    main()
