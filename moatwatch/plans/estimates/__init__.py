"""Sketch- and sample-based estimates for queries whose exact results need too large a shuffle."""
