"""Entry point for ``python -m tallydeck`` and spark-submit."""

from tallydeck.cli import main

if __name__ == "__main__":
    main()
