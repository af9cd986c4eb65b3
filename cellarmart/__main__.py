"""Entry point for ``python -m cellarmart`` and spark-submit."""

from cellarmart.cli import main

if __name__ == "__main__":
    main()
