"""Streaming jobs that incrementally update tables as input files arrive.

The jobs use no watermarks: a renewal can follow its order by years, so late data is never dropped.
Each job produces the same result as its batch counterpart, regardless of micro-batch boundaries.
"""
