"""roadstar: a Spark warehouse for road-accident records.

Raw accident files are cleaned into a staging table, loaded into a star of
time, location, road-condition and cause dimensions, and reported on:
yearly trends, the highways and causes with most accidents, and daily rates
during Carnival against the rest of the year.
"""

__version__ = "0.1.0"
