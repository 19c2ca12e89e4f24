"""Entry point for ``python -m dayshelf`` and ``spark-submit``."""

from dayshelf.cli import main

if __name__ == "__main__":
    main()
