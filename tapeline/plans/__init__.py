"""Named queries: each takes a session and a folder of input tables, and returns a DataFrame.

A query binds input tables and default parameters to a job or report. Jobs write their output to a new
folder under `spark.checkpoint.dir`, and streaming jobs run until all input is processed.
"""
