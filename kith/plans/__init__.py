"""One function per query.

Every query takes ``(spark, folder)`` -- the folder holding the stored tables
(``friend_lines``, ``members``, ``venues``, ``reviews``) -- plus keyword
parameters with defaults, and returns a lazy DataFrame.  The functions that do
the work on DataFrames live in :mod:`kith.operators` and
:mod:`kith.sources`, so they also run on other inputs.
"""
