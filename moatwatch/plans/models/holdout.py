"""Time-based split into training data and a holdout week."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from moatwatch.functions.times import WEEK_DAYS


@dataclass(frozen=True)
class LastWeek:
    """A holdout window of seven local days. Input rows must have a ``local_day`` column."""

    first_day: date

    @classmethod
    def of(cls, df: DataFrame) -> "LastWeek":
        """Return the week ending on the latest day in ``df``, or a placeholder if it is empty."""
        latest_day = df.agg(F.max("local_day")).first()[0] or date(1970, 1, 7)
        return cls(latest_day - timedelta(days=WEEK_DAYS - 1))

    def previous(self) -> "LastWeek":
        """Return the preceding week."""
        return LastWeek(self.first_day - timedelta(days=WEEK_DAYS))

    def days_before(self) -> Column:
        """Return the days until the week starts: 1 on the day before, 0 on its first day."""
        return datediff(lit(self.first_day), "local_day")

    def has_row(self) -> Column:
        return self.days_before().between(1 - WEEK_DAYS, 0)

    def before(self, df: DataFrame) -> DataFrame:
        return df.where(self.days_before() > 0)

    def within(self, df: DataFrame) -> DataFrame:
        return df.where(self.has_row())
