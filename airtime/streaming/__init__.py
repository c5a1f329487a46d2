"""Structured Streaming jobs that incrementally update tables from incoming files.

Each job reads its stream from `arrivals` and any static tables from `source`, runs until the
stream stops, and returns its output table. Results do not depend on arrival order or micro-batch
boundaries, and restarting with the same `target` neither loses nor duplicates rows.
"""
