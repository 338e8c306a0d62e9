"""Word tokenization and text helpers for Spark columns and executor-side Arrow arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelflists.llm.arrays import sum_segments, with_memory_reuse

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process about this much text at a time to bound memory use. A single text is never split.
SLICE_BYTES = 2 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive), escaping special characters."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped_names]


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words: a word count per text and flat indices into a vocabulary."""

    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace, exactly as ``WORD_PATTERN`` does."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    lengths = sum_segments(is_word, parts.value_lengths().to_numpy())
    return TokenizedWords(lengths, encoded.indices.to_numpy(), encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all strings as one flat array, and the byte length of each."""
    strings = strings.cast(pa.string())
    lengths = pc.binary_length(strings).to_numpy()
    if not lengths.any():
        return np.zeros(0, np.uint8), lengths
    _, offsets, data = strings.buffers()
    start = np.frombuffer(offsets, np.int32, strings.offset + 1)[-1]
    return np.frombuffer(data, np.uint8, lengths.sum(), start), lengths


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each covering about ``target_bytes`` of text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // target_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``target_bytes`` in its ``text`` column."""
    for batch in with_memory_reuse(batches):
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def add_text_features(
    docs: DataFrame, schema_ddl: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to ``text`` in an Arrow UDF.

    Existing columns with the same names are replaced. Only the text is sent to Python workers and
    only the new columns are returned; there is no shuffle.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in with_memory_reuse(batches):
            for row_slice in text_slices(texts):
                values = zip(compute(texts[row_slice]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in values]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    feature_cols = F.inline(F.array(compute_features(text_or_empty())))
    return docs.select(*columns_except(docs, schema.names), feature_cols)
