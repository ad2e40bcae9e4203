"""Entry point for ``python -m clickspark.llm``."""

from clickspark.llm.cli import main

if __name__ == "__main__":
    main()
