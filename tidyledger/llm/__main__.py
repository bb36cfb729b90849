"""Run a corpus query on a directory of tables and write the result as Parquet."""

from tidyledger.llm import queries
from tidyledger.queries.__main__ import main

if __name__ == "__main__":
    main(modules=[queries])
