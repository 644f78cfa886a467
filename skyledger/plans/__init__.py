"""Jobs: each function takes a Spark session and the folder holding the feed tables.

Jobs that publish tables store them under the session's checkpoint directory (see
:func:`skyledger.session.storage_root`) and return what they stored; analysis jobs return a lazy
DataFrame over the same shared building blocks in :mod:`skyledger.plans.inputs`.
"""
