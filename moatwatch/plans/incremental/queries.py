"""Queries that build each stored table incrementally from all exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moatwatch.plans.incremental.configuration import CurrentRules, ProtectorHistory
from moatwatch.plans.incremental.retention import EventRetention
from moatwatch.plans.incremental.summaries import DailyRollup, ReportSummaries
from moatwatch.sources.tables import read_exports
from moatwatch.workspace import new_scratch_path
