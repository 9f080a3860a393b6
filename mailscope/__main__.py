"""Entry point for ``python -m mailscope`` and ``spark-submit``."""

from mailscope.cli import main

if __name__ == "__main__":
    main()
