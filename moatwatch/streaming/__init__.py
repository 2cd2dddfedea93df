"""Live tables and feeds built on Structured Streaming.

Exports arrive weeks late and out of order, so most jobs accept arbitrarily late data, and their
results are independent of micro-batch boundaries and restarts. Jobs that consume an unbounded,
roughly ordered stream use a watermark instead and evict state older than it.
"""
