"""Entry point for the corpus CLI, run with ``python -m tripmart.llm`` or ``spark-submit``."""

from tripmart.llm.cli import main

if __name__ == "__main__":
    main()
