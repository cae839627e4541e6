"""Row-level column expressions that never trigger a shuffle.

Long array expressions are written in SQL, which is more concise and takes a single JVM call to
build. Parameters typed ``str`` are column names or SQL expressions, and ``*_sql`` functions return
SQL expressions.
"""
