"""Export notice documents as files of any size, with a manifest for verification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.notices.digests import DIGEST_KEYS, DOCUMENT_HEAD, DOCUMENT_TAIL
from shelflists.sources.documents import write_documents
from shelflists.sources.scratch import materialize
from shelflists.sources.versioned import VersionedTable, fingerprint

_MANIFEST_SCHEMA = "event_def long, run_day date, file_name string, n_outputs long, n_bytes long, sha256 string"
_HEAD, _BODY, _TAIL = range(3)


def export_documents(
    digests: DataFrame, outputs: DataFrame, output_dir: str
) -> DataFrame:
    """Write a file for each template and day in ``digests``, and return the stored manifest.

    ``outputs`` holds the digests' matched outputs. File names include a checksum, so reruns are
    idempotent, and a day with additional notices gets a new file alongside the old one. The
    manifest is published last, so it references only complete files.
    """
    name = F.concat_ws("_", *DIGEST_KEYS).alias("name")

    def build_fragments(
        df: DataFrame, section: int, order: Column, text: Column
    ) -> DataFrame:
        position = F.struct(
            F.lit(section).alias("section"), order.cast("long").alias("order")
        )
        return df.select(name, position.alias("position"), text.alias("text"))

    counts = outputs.groupBy(*DIGEST_KEYS).agg(F.count("*").alias("n_outputs"))
    digests = materialize(
        digests.join(counts, DIGEST_KEYS, "left").fillna(0, ["n_outputs"]), "digests"
    )
    fragments = (
        build_fragments(digests, _HEAD, F.lit(0), F.lit(DOCUMENT_HEAD))
        .union(build_fragments(outputs, _BODY, F.col("output_id"), F.col("data")))
        .union(build_fragments(digests, _TAIL, F.lit(0), F.lit(DOCUMENT_TAIL)))
    )
    written_files = write_documents(fragments, output_dir, "{name}_{sha256:.16}.xml")
    entries = digests.withColumn("name", name).join(written_files, "name")

    manifest = VersionedTable(
        digests.sparkSession, f"{output_dir}/manifest", _MANIFEST_SCHEMA
    )
    notes = {"contents": entries.select(fingerprint(*entries.columns)).first()[0]}
    if manifest.manifest().notes != notes:
        manifest.replace(entries, notes=notes)
    return manifest.read()
