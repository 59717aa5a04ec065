"""Streaming jobs that incrementally update stored tables as input files arrive.

Each job processes the files added since its last run and returns the table it maintains; with
``every`` it keeps running instead. Late data is always accepted, so there are no watermarks, and the
result does not depend on arrival order, batch boundaries or restarts. State is kept in stored tables,
and each batch reads only the dates it can affect.
"""
