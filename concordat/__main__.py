"""Entry point for `python -m concordat` and for spark-submit."""

from concordat.cli import main

if __name__ == "__main__":
    main()
