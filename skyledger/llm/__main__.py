"""Entry point for the text preprocessing CLI. Run with ``python -m`` or ``spark-submit``."""

from skyledger.llm.cli import main

if __name__ == "__main__":
    main()
