"""Reuse of large column expressions within one Spark application.

Building a Column from Python costs one JVM call per node.  The validation
and level expressions have thousands of nodes, so they are built once per
SparkContext and reused by every job of the application.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(fn):
    """Memoise an expression builder (hashable arguments) per active SparkContext."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), sc.applicationId if sc is not None else None, args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
