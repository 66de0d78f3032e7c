"""Column expressions: text, time, rate and sentiment functions.

Every function returns a native Spark ``Column`` so it runs inside whole-stage
code generation or, for array work, in the JVM's higher-order functions.
"""
