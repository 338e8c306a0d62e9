"""Exact token counts using the single-token fast path of ``tokenizer.Encoder``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.llm.tokenizer import Encoder
from shelflists.llm.words import add_text_features, text_or_empty


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row's full ``text`` in one scan.

    Counts match the tokenizer library's without special tokens, truncation or padding. Null text
    is treated as empty and has no tokens. Duplicate rows are preserved, and empty input returns
    no rows. Existing columns pass through, unless replaced by a new column of the same name.
    """
    encoder = Encoder(tokenizer_file)
    with_bytes_df = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    counts_df = add_text_features(
        with_bytes_df, "n_tokens long", lambda texts: [encoder.count(texts)]
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
