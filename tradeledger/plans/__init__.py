"""Batch jobs. Each takes a SparkSession and the landing zone inputs, and returns a DataFrame.

``source`` is the input table directory or a ``LandingZone``. Jobs that write their result also
take an ``output`` directory, which defaults to scratch space in the shared directory.
"""
