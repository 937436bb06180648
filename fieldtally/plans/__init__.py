"""Predefined queries, each with the signature ``(spark, source, settings) -> DataFrame``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the default settings.
This reference SQL favors readability and correctness over performance; the tests validate every
query against it.
"""
