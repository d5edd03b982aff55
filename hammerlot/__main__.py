"""Entry point for ``python -m hammerlot`` and ``spark-submit``."""

from hammerlot.cli import main

if __name__ == "__main__":
    main()
