"""Jobs and queries, organised by domain.

Jobs are classes with their own input, output and checkpoint locations. Queries are functions that take
``(spark, data_dir)``, read a directory of input tables and return the result. Where a query has a plain SQL
equivalent, it is stored in the domain's ``sql`` directory.
"""
