"""Batch jobs, organized by business area.

Each module has two layers. Functions that take an ``Erp`` are transformations and write only intermediate results.
Functions that take ``(spark, source, ...)`` are job entry points: they validate their arguments, write the result to
``output`` and return it. Where a result can be expressed in SQL, a ``.sql`` file named after the job sits next to the
module, and the tests compare the two implementations.
"""
