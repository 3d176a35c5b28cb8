"""Column expressions: every function returns a native Spark ``Column``.

Nothing here is a Python UDF, so all of it stays inside whole-stage codegen.
"""
