"""Reports and analytics over web application firewall exports, built on Spark DataFrames."""

__version__ = "0.1.0"
