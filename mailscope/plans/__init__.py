"""Ready-made reports over a folder of Parquet tables.

Each is a function of a session and that folder, and returns a DataFrame. The tables and their
schemas are listed in ``mailscope.schemas``. Where plain SQL can state a report, a ``*_sql``
module beside it does so in DuckDB's dialect, and the tests compare the two.
"""
