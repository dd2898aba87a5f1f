"""pitwall: sports results, odds and betting analytics as Spark DataFrame jobs.

Every job is a function from DataFrames (or a folder of landed tables) to a
DataFrame.  Jobs answer for all entities at once; a single driver, team or
bet is a filter on the result.
"""

__version__ = "0.1.0"
