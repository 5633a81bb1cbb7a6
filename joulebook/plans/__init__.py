"""Multi-step jobs that write tables: loads, merges, repairs, exports and report runs.

Each job takes its target warehouse or directory. Its ``run_*`` function runs it against a working copy in
scratch space and returns the written output, so the input data is never modified.
"""
