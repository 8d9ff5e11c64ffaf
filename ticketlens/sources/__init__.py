"""Readers with declared schemas, tenant settings and table sinks."""
