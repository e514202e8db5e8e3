"""tripstar: a Spark lakehouse for taxi trip records.

Raw monthly trip files land in a bronze table, are cleaned month by month
into silver, and are loaded into a star schema (five dimensions and a trip
fact) that analyses query. Every step is a DataFrame transformation, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
