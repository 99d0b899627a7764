"""The jobs, by subject.

In each package, `queries` runs the subject's work over a folder of tables, and `sql` states the
same results in DuckDB's SQL, where SQL can, as an independent check for the tests.
"""
