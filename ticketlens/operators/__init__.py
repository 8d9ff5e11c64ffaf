"""DataFrame -> DataFrame operators, one module per subject.

Every operator is lazy: it composes Spark plans and never collects rows.
``region_schema`` (the tenant) is a leading key of every join, group and window.
"""
