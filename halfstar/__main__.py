"""Entry point for ``python -m halfstar``."""

from halfstar.cli import main

main()
