"""eventboard: Spark jobs for incident-call statistics and a live transit status board.

Both halves read message logs (one row per delivered message, payload as JSON
text), decode them with built-in column expressions, and reduce them with
joins, grouped aggregates and windows.  Every job is a function from
DataFrames to a DataFrame; batch jobs and Structured Streaming jobs share the
same operators.
"""

__version__ = "0.1.0"
