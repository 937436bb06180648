"""Jobs that write their results to storage. All are safe to rerun after an interruption.

Each job writes under its ``output`` path. If none is given, it uses a new directory in the shared
work directory, which is convenient for ad hoc runs.
"""
