"""A live tips table that analysts can query while the stream writes to it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit, year
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.tips.records import tip_day, tip_rows
from millrace.sources.topics import POSITION
from millrace.streaming import sinks
from millrace.streaming.settings import StreamSettings


@dataclass(frozen=True)
class LiveTipsTable:
    """A catalog table ``name`` backed by files in ``folder``. Each query reads the current data."""

    spark: SparkSession
    name: str
    folder: str

    def fill(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that appends the parsed tips to the table."""
        return sinks.to_live_table(tip_rows(records), self.name, self.folder, settings)

    def compliment_counts(self) -> DataFrame:
        """Return the distinct compliment counts, including null."""
        return self._select("DISTINCT compliment_count")

    def tally(self) -> DataFrame:
        """Return one row with the total tip count and the count with exactly one compliment."""
        return self._select(
            "count(*) AS table_rows, count_if(compliment_count = 1) AS one_compliment_tips"
        )

    def ages(self, today: date) -> DataFrame:
        """Return each tip's age in days and as a difference in calendar years."""
        return self.spark.table(self.name).select(
            *POSITION,
            "user_id",
            "text",
            "date",
            datediff(lit(today), tip_day()).alias("diff_days"),
            (today.year - year(tip_day())).alias("diff_years"),
        )

    def _select(self, columns: str) -> DataFrame:
        return self.spark.sql(f"SELECT {columns} FROM IDENTIFIER(?)", args=[self.name])
