"""Structured Streaming jobs that keep stored tables up to date.

All jobs accept arbitrarily late data, so none sets a watermark. Their results are independent of
arrival order, micro-batch boundaries and restarts.
"""
