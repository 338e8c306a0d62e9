"""Write text documents of any size from ordered fragments, one file per document."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from shelflists.operators.joins import shuffle_partition_count
from shelflists.sources import files
from shelflists.sources.scratch import materialize

_WRITE_RESULT_SCHEMA = "name string, file_name string, n_bytes long, sha256 string"


def write_documents(
    fragments: DataFrame, output_dir: str, file_name_template: str
) -> DataFrame:
    """Write one UTF-8 file per ``name``, joining ``text`` by ``position`` with no separators.

    ``file_name_template`` is formatted with ``{name}`` and ``{sha256}``. Fragments stream through
    Spark's external sort, so documents need not fit in memory. Each file is moved to its final
    path only when complete, and existing files are never overwritten. Returns the name, file
    name, size and checksum of each document.
    """
    spark = fragments.sparkSession
    # Arrow uses the s3:// scheme where Hadoop uses s3a://.
    output_uri = files.make_folder(spark, output_dir).replace("s3a://", "s3://", 1)

    # Nested functions are pickled by value, so executors don't need this package installed.
    def write_document(
        fs: FileSystem, root: str, name: str, chunks: Iterable[bytes]
    ) -> dict:
        tmp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        checksum = hashlib.sha256()
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
                checksum.update(chunk)
            n_bytes = stream.tell()
            sha256 = checksum.hexdigest()
        file_name = file_name_template.format(name=name, sha256=sha256)
        if fs.get_file_info(f"{root}/{file_name}").is_file:
            fs.delete_file(tmp_path)
        else:
            fs.move(tmp_path, f"{root}/{file_name}")
        return {
            "name": name,
            "file_name": file_name,
            "n_bytes": n_bytes,
            "sha256": sha256,
        }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for name, document_rows in groupby(rows, itemgetter(0)):
            write_result = write_document(
                fs, root, name, map(itemgetter(1), document_rows)
            )
            yield pa.RecordBatch.from_pylist([write_result])

    sorted_df = (
        fragments.repartition(shuffle_partition_count(spark), "name")
        .sortWithinPartitions("name", "position")
        .select("name", fragments["text"].cast("binary"))
    )
    return materialize(
        sorted_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), "documents"
    )
