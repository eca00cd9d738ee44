"""meteospark: hourly weather readings to daily metric summaries, on Spark.

Operators take and return DataFrames; jobs in ``meteospark.plans`` chain them
from landed tables to CSV exports and an upserted daily store.
"""

__version__ = "0.1.0"
