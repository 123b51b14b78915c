"""tripmart: a Spark-native taxi-trip warehouse.

Cleans and conforms two differently shaped trip feeds, routes bad rows to a
reject table, builds a star schema with deterministic keys and answers
aggregate queries (data marts) over it with DataFrames and Spark SQL.
"""

__version__ = "0.1.0"
