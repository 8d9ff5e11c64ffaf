"""Named reports over a folder of raw input tables.

:class:`~ticketlens.plans.inputs.Inputs` reads the raw tables of one folder and
derives the shared clean tables lazily; :mod:`ticketlens.plans.reports` holds one
function ``(spark, folder) -> DataFrame`` per named report.
"""
