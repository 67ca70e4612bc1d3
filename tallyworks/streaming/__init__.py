"""Structured Streaming jobs that incrementally update saved tables as ledger rows arrive.

Late-arriving rows must always be applied, so no job sets a watermark. Each job converges to the
same result as its batch counterpart regardless of arrival order, micro-batch boundaries or the
number of restarts.
"""
