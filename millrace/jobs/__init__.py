"""The jobs, by the data that they work on.

In each package, ``queries`` runs the jobs end to end over the recorded tables of a data folder,
and ``sql`` states the same results independently, in DuckDB's SQL, wherever they are fixed.
"""
