"""Build one XML digest of rendered notices per template and day."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.catalog import Catalog
from shelflists.functions.text import null_to_empty
from shelflists.functions.times import format_date_columns, timestamp_ntz_lit
from shelflists.operators.joins import filter_by_keys
from shelflists.sources.scratch import materialize_with_metrics

# XML header and footer that enclose a digest's notices.
DOCUMENT_HEAD = "<?xml version='1.0' encoding='UTF-8'?>\n<file type='notice'>"
DOCUMENT_TAIL = "</file>"

DIGEST_KEYS = ["event_def", "run_day"]

# Output ids are unique, so a part that spans 2 ** 12 ids has at most that many outputs.
_PART_BITS = 12


def wrap_document(body: Column | str) -> Column:
    """Wrap ``body`` in the XML header and footer without escaping it."""
    return F.concat(F.lit(DOCUMENT_HEAD), null_to_empty(body), F.lit(DOCUMENT_TAIL))


def ran_on(day: date) -> Column:
    """Match events that ran on ``day``, using a timestamp range to allow file skipping."""
    start = datetime.combine(day, time.min)
    end = start + timedelta(days=1)
    return (F.col("run_time") >= timestamp_ntz_lit(start)) & (
        F.col("run_time") < timestamp_ntz_lit(end)
    )


def requested_outputs(events: DataFrame) -> DataFrame:
    """Return the distinct ``output_id`` values per template and day, including nulls."""
    requests = events.select("event_def", F.to_date("run_time"), "template_output")
    return (
        requests.toDF(*DIGEST_KEYS, "output_id").dropna(subset=DIGEST_KEYS).distinct()
    )


def matched_outputs(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """Inner-join the requested outputs to their ``data``. Both inputs may be streaming."""
    rendered = outputs.select(
        F.col("id").alias("output_id"), null_to_empty("data").alias("data")
    )
    matched = requested_outputs(events).join(rendered, "output_id")
    return matched.select(*DIGEST_KEYS, "output_id", "data")


def _joined(text_col: str, order_col: str) -> Column:
    """Concatenate a group's non-null ``text_col`` values, ordered by ``order_col``."""
    fragments = F.collect_list(
        F.when(F.col(text_col).isNotNull(), F.struct(order_col, text_col))
    )
    return F.array_join(F.sort_array(fragments)[text_col], "")


def _aggregate_parts(outputs: DataFrame) -> DataFrame:
    part = F.shiftright("id", _PART_BITS).alias("part")
    return outputs.groupBy(*DIGEST_KEYS, part).agg(
        F.count("id").alias("n_outputs"), _joined("data", "id").alias("body")
    )


def _join_outputs(events: DataFrame, outputs: DataFrame, how: str) -> DataFrame:
    return requested_outputs(events).join(
        outputs, F.col("output_id") == F.col("id"), how
    )


def distinct_digest_keys(events: DataFrame) -> DataFrame:
    """Return the distinct (template, day) pairs that have an event."""
    return requested_outputs(events).select(*DIGEST_KEYS).distinct()


def digest_parts(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each digest's ``body`` in bounded-size chunks, with ``part`` giving their order.

    Use this for digests too large to fit in a single value. A placeholder empty part is added
    only for digests with no outputs.
    """
    matched = _join_outputs(events, outputs, "inner")
    empty = distinct_digest_keys(events).join(
        matched.select(*DIGEST_KEYS).distinct(), DIGEST_KEYS, "left_anti"
    )
    return _aggregate_parts(matched).union(
        empty.select(*DIGEST_KEYS, F.lit(0), F.lit(0), F.lit(""))
    )


def digest_bodies(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return ``n_outputs`` and the full ``body`` for each template and day that has an event.

    A digest's final task receives only pre-aggregated parts. Spark limits a single value to 2 GB.
    """
    return (
        _aggregate_parts(_join_outputs(events, outputs, "left"))
        .groupBy(*DIGEST_KEYS)
        .agg(
            F.sum("n_outputs").alias("n_outputs"), _joined("body", "part").alias("body")
        )
    )


def all_digests(catalog: Catalog) -> DataFrame:
    """Return the ``xml`` document for each template and day."""
    bodies = digest_bodies(catalog["trigger_event"], catalog["event_output"])
    return bodies.select(*DIGEST_KEYS, "n_outputs", wrap_document("body").alias("xml"))


@dataclass(frozen=True)
class DailyRun:
    """One day's ``events``, the ``outputs`` they reference, and a digest key for each template."""

    events: DataFrame
    outputs: DataFrame
    digests: DataFrame

    @classmethod
    def select(cls, catalog: Catalog, today: date, days_back: int) -> "DailyRun":
        """Build the run for the date ``days_back`` days before ``today``.

        Outputs are filtered first by the day's id range, which allows file skipping, and then by
        the exact ids. This avoids shuffling the output data of other days.
        """
        if days_back < 0:
            raise ValueError("the number of days back cannot be negative")
        day = today - timedelta(days=days_back)
        events, id_stats = materialize_with_metrics(
            catalog["trigger_event"].filter(ran_on(day)),
            "day-events",
            count=F.count("template_output"),
            low=F.min("template_output"),
            high=F.max("template_output"),
        )
        outputs_in_range = catalog["event_output"].filter(
            F.col("id").between(id_stats["low"], id_stats["high"])
        )
        output_ids = events.select(F.col("template_output").alias("id")).dropna()
        templates = catalog["trigger_event"].select("event_def").dropna().distinct()
        digests = templates.withColumn("run_day", F.lit(day))
        return cls(
            events,
            filter_by_keys(outputs_in_range, output_ids, "id", id_stats["count"]),
            digests,
        )


def daily_digests(catalog: Catalog, today: date, days_back: int) -> DataFrame:
    """Return each template's document for ``days_back`` days before ``today``, even if empty."""
    run = DailyRun.select(catalog, today, days_back)
    return run.digests.join(
        digest_bodies(run.events, run.outputs), DIGEST_KEYS, "left"
    ).select(
        "event_def",
        *format_date_columns(F.col("run_day")),
        F.coalesce("n_outputs", F.lit(0)).alias("n_outputs"),
        wrap_document("body").alias("xml"),
    )
