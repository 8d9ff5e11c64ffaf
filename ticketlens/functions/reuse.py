"""Build a rule-derived Column once per process and reuse it.

A classification rule folds dozens of phrases into one ``when`` chain, and
each ``pyspark.sql.functions`` call is a round trip to the JVM.  Such
expressions depend only on column names and the rules, and an unresolved
Column can be used in any number of DataFrames, so reports share one copy
instead of rebuilding it for every plan.  Calls with a Column argument are
not cached (a Column has no value identity).
"""

from __future__ import annotations

import functools
from dataclasses import is_dataclass

from pyspark import SparkContext

_PLAIN = (str, int, float, bool, type(None))


def _hashable(v) -> bool:
    if isinstance(v, _PLAIN):
        return True
    if isinstance(v, tuple):
        return all(_hashable(x) for x in v)
    return is_dataclass(v) and getattr(v, "__dataclass_params__").frozen


def reusable(fn):
    """Cache ``fn``'s Column result per (JVM, arguments) when all arguments are plain values."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if not all(_hashable(a) for a in args) or not all(_hashable(v) for v in kwargs.values()):
            return fn(*args, **kwargs)
        sc = SparkContext._active_spark_context
        key = (id(sc._jvm) if sc is not None else None, args, tuple(sorted(kwargs.items())))
        try:
            hash(key)
        except TypeError:  # e.g. rules holding a list
            return fn(*args, **kwargs)
        if key not in cache:
            cache[key] = fn(*args, **kwargs)
        out = cache[key]
        return list(out) if isinstance(out, list) else out

    return wrapper
