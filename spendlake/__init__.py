"""spendlake: daily cloud-spend tables, quality gates and spend explanations on Spark.

Every operator takes and returns DataFrames; jobs in ``spendlake.plans`` and
``spendlake.streaming`` read tables from a folder, write the layers they own and
return the result read back from storage.
"""

__version__ = "0.1.0"
