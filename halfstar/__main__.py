"""Entry point for `python -m halfstar` and for spark-submit."""

from halfstar.cli import main

if __name__ == "__main__":
    main()
