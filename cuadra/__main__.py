"""Entry point for `python -m cuadra`. This file can also be passed to `spark-submit`."""

from cuadra.cli import main

if __name__ == "__main__":
    main()
