"""Stream-stream join of notice events with their rendered outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelflists.notices.digests import matched_outputs
from shelflists.operators.joins import with_partition_salt
from shelflists.streaming.job import StreamJob


class NoticeOutputs(StreamJob):
    """Appends each notice once per template and day, whichever side of the join arrives first."""

    tables = ("trigger_event", "event_output")

    def writer(self, events: DataFrame, outputs: DataFrame) -> DataStreamWriter:
        # Streaming deduplication only runs after the shuffle, so deduplicate with a salt first
        # to limit skew when many events share one output.
        daily_events = events.withColumn("run_time", F.to_date("run_time"))
        notices = matched_outputs(
            with_partition_salt(daily_events).dropDuplicates(), outputs
        )
        return notices.writeStream.format("parquet").option(
            "path", f"{self.folder}/notices"
        )

    def result(self) -> DataFrame:
        schema = "event_def long, run_day date, output_id long, data string"
        return self.catalog.spark.read.schema(schema).parquet(f"{self.folder}/notices")
