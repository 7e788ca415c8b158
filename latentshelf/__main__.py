"""Entry point for `python -m latentshelf` and for spark-submit."""

from latentshelf.cli import main

if __name__ == "__main__":
    main()
