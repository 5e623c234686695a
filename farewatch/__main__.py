"""Entry point for ``python -m farewatch`` and ``spark-submit``."""

from farewatch.cli import main

main()
