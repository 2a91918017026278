"""Command-line entry point for the corpus jobs: `python -m cuadra.llm`."""

from cuadra.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
