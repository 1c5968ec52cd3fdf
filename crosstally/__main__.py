"""Entry point for ``python -m crosstally`` and ``spark-submit``."""

from crosstally.cli import main

main()
