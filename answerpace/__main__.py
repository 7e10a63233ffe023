"""Entry point for ``python -m answerpace`` and for spark-submit."""

from answerpace.cli import main

if __name__ == "__main__":
    main()
