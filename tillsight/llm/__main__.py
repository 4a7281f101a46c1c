"""Entry point of ``python -m tillsight.llm``."""

from tillsight.llm.cli import main

if __name__ == "__main__":
    main()
