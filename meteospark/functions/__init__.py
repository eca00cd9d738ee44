"""Column expressions: unit conversions, epoch/date arithmetic and geodesy.

Every function here returns a native Spark ``Column``, so the work stays
inside whole-stage code generation; none of them is a Python UDF.
"""
