"""Column expressions built only from Spark's built-in functions.

Everything here stays inside whole-stage code generation: no Python UDFs.
"""
