"""Entry point for ``python -m terrashelf`` and spark-submit."""

from terrashelf.cli import main

if __name__ == "__main__":
    main()
