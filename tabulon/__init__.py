"""tabulon: table analytics, tabular machine learning and recommendation on Spark.

Operators take DataFrames and column names and return DataFrames; jobs in
``tabulon.plans`` and ``tabulon.streaming`` read the input tables from a folder,
run one piece of analysis and, where they publish a table, write it under the
session's shared checkpoint folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
