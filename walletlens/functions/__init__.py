"""Reusable builders for scalar SQL expressions.

The functions take and return Spark SQL expressions as strings, for use in ``selectExpr`` and ``expr``. The wallet
table needs several hundred expression nodes, and a string reaches the JVM in one call, whereas ``Column`` objects
need one call per node.
"""
