"""Parse notice documents into rows for a downstream mailer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.notices.digests import DIGEST_KEYS, wrap_document

_DOCUMENT_SCHEMA = """
    notice array<struct<
        _type: string, patron: string, item: array<struct<_due: string, title: string>>
    >>,
    parsed_to_end boolean,
    _corrupt_record string
"""

# The parser stops silently at an unmatched closing tag. This sentinel confirms it reached the end.
_END_MARK = "<parsed_to_end>true</parsed_to_end>"


def parse_notices(outputs: DataFrame) -> DataFrame:
    """Parse each template's daily document into one row per notice item.

    ``outputs`` holds matched outputs. Each is parsed separately, which distributes a high-volume
    day across the cluster and isolates malformed fragments. ``status`` is one of:

    - ``ready``: the notice has a patron;
    - ``no_patron``: the notice has no patron and cannot be addressed;
    - ``empty``: the output contains no notices;
    - ``malformed``: the output is not well-formed XML, and ``raw`` retains its text for repair.

    ``notice_no`` is 1-based within an output and ``item_no`` within a notice; each is 0 when
    there is no corresponding notice or item.
    """
    xml = wrap_document(F.concat("data", F.lit(_END_MARK)))
    document = F.from_xml(xml, _DOCUMENT_SCHEMA, {"mode": "PERMISSIVE"})
    is_truncated = F.col("document.parsed_to_end").isNull()
    is_malformed = F.col("document._corrupt_record").isNotNull() | is_truncated
    notices = F.posexplode_outer(F.when(~is_malformed, F.col("document.notice")))
    status = (
        F.when(is_malformed, "malformed")
        .when(F.col("notice_no").isNull(), "empty")
        .when(F.col("notice.patron") != "", "ready")
        .otherwise("no_patron")
    )
    position_cols = (
        F.coalesce(F.col(name) + 1, F.lit(0)).cast("long").alias(name)
        for name in ("notice_no", "item_no")
    )
    return (
        outputs.withColumn("document", document)
        .select("*", notices.alias("notice_no", "notice"))
        .select("*", F.posexplode_outer("notice.item").alias("item_no", "item"))
        .select(
            *DIGEST_KEYS,
            "output_id",
            *position_cols,
            status.alias("status"),
            F.col("notice._type").alias("notice_type"),
            "notice.patron",
            "item.title",
            F.col("item._due").try_cast("date").alias("due_date"),
            F.when(is_malformed, F.col("data")).alias("raw"),
        )
    )
