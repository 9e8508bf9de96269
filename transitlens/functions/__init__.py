"""Column expressions: date parsing, keys, formatting and arithmetic.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; nothing here is a Python UDF.
"""
