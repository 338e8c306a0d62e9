"""Main-text extraction from web pages, using one inferred wrapper (page template) per host."""

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.llm.main_text import extract_article_text
from shelflists.llm.markup import parse
from shelflists.llm.words import (
    columns_except,
    slice_batches,
    text_or_empty,
    text_slices,
)
from shelflists.llm.wrappers import Term, generalise, trim_wrapper, build_wrapper
from shelflists.operators.joins import broadcast_threshold, lookup
from shelflists.sources.scratch import materialize_with_metrics

_WRAPPER_SCHEMA = "host string, wrapper binary"

# Number of salt buckets per host in the first stage of merging partial wrappers.
_MERGE_PIECES = 64

_WRAPPER_CACHE_SIZE = 256


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercased host of a URL without user info or port, or null if it has none."""
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
    return F.nullif(F.lower(F.regexp_extract(url_col, host_pattern, 1)), F.lit(""))


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Infer a partial wrapper for each host in each slice of pages, on the map side."""
    for batch in slice_batches(batches):
        wrappers: dict[str, Term] = {}
        for host, html in zip(
            batch["host"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            page_wrapper = build_wrapper(parse(html))
            wrappers[host] = (
                generalise(wrappers[host], page_wrapper)
                if host in wrappers
                else page_wrapper
            )
        serialized = [trim_wrapper(wrapper).dumps() for wrapper in wrappers.values()]
        yield pa.record_batch({"host": list(wrappers), "wrapper": serialized})


def _merge_wrappers(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partials = (
        Term.loads(serialized)
        for batch in batches
        for serialized in batch["wrapper"].to_pylist()
    )
    merged = reduce(
        lambda acc, wrapper: trim_wrapper(generalise(acc, wrapper)), partials
    )
    yield pa.record_batch({"host": [key[0].as_py()], "wrapper": [merged.dumps()]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all its pages, shuffling wrappers but not pages."""
    pages_with_host = pages.select(
        extract_host().alias("host"), text_or_empty("html").alias("text")
    ).dropna()
    return (
        pages_with_host.mapInArrow(_infer_partial_wrappers, _WRAPPER_SCHEMA)
        .withColumn("piece", F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_PIECES)))
        .groupBy("host", "piece")
        .applyInArrow(_merge_wrappers, _WRAPPER_SCHEMA)
        .groupBy("host")
        .applyInArrow(_merge_wrappers, _WRAPPER_SCHEMA)
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    load_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(Term.loads)

    def extract_text(html: pa.StringScalar, serialized: pa.BinaryScalar) -> str:
        page = parse(html.as_py())
        return extract_article_text(
            page,
            (
                load_wrapper(serialized.as_py())
                if serialized.is_valid
                else build_wrapper(page)
            ),
        )

    for pages, wrappers in batches:
        for rows in text_slices(pages):
            yield pa.array(map(extract_text, pages[rows], wrappers[rows]), pa.string())


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's article ``text`` and its ``n_chars``, from ``url`` and the full ``html``.

    ``wrappers`` is the output of ``infer_wrappers``; by default it is inferred from ``pages``.
    A page without a host or wrapper falls back to a wrapper built from that page alone. Null or
    empty HTML, or a page without an article, yields an empty string; sections that tie for best
    are all included. Every input row produces an output row, including duplicates, and empty input
    produces no rows. Other columns pass through; existing ``text`` and ``n_chars`` are replaced.
    """
    wrappers, metrics = materialize_with_metrics(
        infer_wrappers(pages) if wrappers is None else wrappers,
        "wrappers",
        n_bytes=F.sum(F.octet_length("host") + F.octet_length("wrapper") + 32),
    )
    keyed_pages = pages.select(
        F.struct(*columns_except(pages, ["text", "n_chars"])).alias("page"),
        extract_host().alias("host"),
        text_or_empty("html").alias("html"),
    )
    can_broadcast = (metrics["n_bytes"] or 0) <= broadcast_threshold(pages.sparkSession)
    text = F.arrow_udf(_extract_text_batches, "string")("html", "wrapper")
    extracted = lookup(
        keyed_pages, wrappers, "host", "left", small=can_broadcast
    ).select("page.*", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
