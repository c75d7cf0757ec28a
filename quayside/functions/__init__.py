"""Column expressions shared by the decoders, partitioners and reports.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation; the only Python
helper is the per-value directory-name decoder in ``paths``.
"""
