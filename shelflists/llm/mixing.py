"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled once per epoch, concatenated into a word stream and split into
fixed-size blocks. Slot ``i`` is assigned to the source whose cumulative weight interval contains
the ``i``-th van der Corput point, and a source's ``r``-th slot gets its ``r``-th block. As a result,
any contiguous range of slots approximates the target proportions, not just the full mix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflists.llm.words import columns_except, text_or_empty, word_count
from shelflists.operators.joins import broadcast_if_fits, fits_broadcast, lookup
from shelflists.sources.scratch import materialize, materialize_with_metrics

# Maximum resolution, in bits, of the grid that bins the range join between points and sources.
_GRID_BITS = 12


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))


def round_robin_weights(pattern: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in pattern])[position % len(pattern)]


def _document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("source", "text").alias("content"))


@dataclass(frozen=True)
class Mix:
    """A weighted mixture of documents.

    ``sizes`` has one row per document and ``targets`` one per source. ``pieces`` is the schedule:
    each row places ``length`` words of a document, from word ``start``, at ``offset`` in the block
    for ``slot``.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each document's source target and number of words ``taken``, counting repeats."""
        word_counts = self.pieces.groupBy("document").agg(
            F.sum("length").alias("taken")
        )
        return self.sizes.join(word_counts, "document", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once for each epoch that includes them.

        Texts are never truncated: the document that crosses a source's target is included if at
        least half of it was sampled.
        """
        word_counts = self.pieces.groupBy("document", "size").agg(
            F.sum("length").alias("taken")
        )
        repeat_counts = word_counts.select(
            "document", F.round(F.col("taken") / F.col("size")).alias("times")
        )
        row_struct = F.struct(*columns_except(docs)).alias("row")
        keyed_docs = docs.select(_document_key().alias("document"), row_struct)
        sampled_docs = keyed_docs.dropDuplicates(["document"]).join(
            repeat_counts, "document"
        )
        return sampled_docs.select(
            F.inline(F.array_repeat("row", F.col("times").cast("int")))
        )


def _allocate_source_budgets(
    sizes: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in order of cap / weight. Treating each prefix of that
    order as saturated gives a candidate level (words per unit weight) for the remaining sources,
    and the true level is the largest candidate. Returns one row per source.
    """
    sources = (
        sizes.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    running_window = Window.orderBy(F.try_divide(cap, "weight"), "source_key")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_words = F.sum(cap).over(running_window) - cap
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    level = F.try_divide(
        F.sum("source_size").over(full_window) * float(budget) - saturated_words,
        remaining_weight,
    )
    target = F.least(cap, F.col("weight") * F.max("level").over(full_window))
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def _add_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group, however large.

    The ``stretch`` column must split each group into buckets that are contiguous in sort order.
    Sums are computed within each bucket and across bucket totals, so no task handles a whole group.
    """
    keys = [*group_cols, "stretch"]
    bucket_totals = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("stretch")
    ) - F.col("total")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = df.join(bucket_totals.select(*keys, offset.alias("before")), keys)
    return with_offsets.withColumn(
        "before", F.col("before") + F.sum(value).over(window) - value
    )


def _build_shuffled_blocks(sizes: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and return the chunks in each ``block``, up to its quota."""
    size, quota = F.col("size"), F.col("quota")
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))
    # Use about sqrt(n) buckets of sqrt(n) documents to keep both levels of the prefix sum small.
    bucket = F.floor(F.col("draw") / 2.0**64 * F.sqrt("source_docs"))
    epoch_docs = (
        sizes.filter((size > 0) & (quota > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "document"))
        .withColumn("stretch", bucket)
    )
    doc_start, doc_end = F.col("first"), F.col("end")
    spans = (
        _add_prefix_sum(epoch_docs, ["source_key", "epoch"], ["draw", "document"], size)
        .withColumn("first", F.col("epoch") * F.col("source_size") + F.col("before"))
        .withColumn("end", F.least(doc_start + size, quota))
        .filter(doc_start < quota)
    )
    blocks = F.sequence(
        F.expr(f"first div {block_size}"), F.expr(f"(end - 1) div {block_size}")
    )
    block_start = F.col("block") * block_size
    chunk_start = F.greatest(doc_start, block_start)
    return spans.withColumn("block", F.explode(blocks)).select(
        "source_key",
        "source",
        "block",
        (chunk_start - block_start).alias("offset"),
        "document",
        "doc_id",
        "size",
        "epoch",
        (chunk_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + block_size) - chunk_start).alias("length"),
    )


def _build_schedule(targets: DataFrame, n_sources: int, n_blocks: int) -> DataFrame:
    """Assign each ``slot`` to a source, with its rank among that source's slots as ``block``.

    The first 2^k van der Corput points are the multiples of 2^-k, so using 2^k >= ``n_blocks``
    slots guarantees enough for every source. Slots beyond a source's last block are unused.
    """
    bits = (n_blocks - 1).bit_length()
    cell_bits = max(bits - _GRID_BITS, 0)

    def scale_to_slots(blocks_expr: str) -> Column:
        return F.expr(
            f"cast({blocks_expr} as decimal(19)) * {1 << bits} div {n_blocks}"
        )

    low, high = F.col("low"), F.col("high")
    cells = F.sequence(F.shiftright(low, cell_bits), F.shiftright(high - 1, cell_bits))
    grid = (
        targets.filter(F.col("blocks") > 0)
        .withColumn("so_far", F.sum("blocks").over(Window.orderBy("source_key")))
        .select(
            "source_key", scale_to_slots("so_far - blocks"), scale_to_slots("so_far")
        )
        .toDF("source_key", "low", "high")
        .withColumn("cell", F.explode(cells))
    )
    slot, point = F.col("slot"), F.col("point")
    reversed_bits = (
        F.shiftleft(F.shiftright(slot, k) % 2, bits - 1 - k) for k in range(bits)
    )
    slots = (
        targets.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", sum(reversed_bits, F.lit(0).cast("long")))
        .withColumn("cell", F.shiftright(point, cell_bits))
        .join(broadcast_if_fits(grid, n_sources + (1 << _GRID_BITS)), "cell")
        .filter((low <= point) & (point < high))
        .select("source_key", slot, F.shiftright(slot, bits // 2).alias("stretch"))
    )
    ranked_slots = _add_prefix_sum(slots, ["source_key"], ["slot"], F.lit(1))
    return ranked_slots.select("slot", "source_key", F.col("before").alias("block"))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_size: int = 1024,
    seed: int = 0,
) -> Mix:
    """Mix documents (``doc_id``, ``source``, ``text``) to ``budget`` times their total word count.

    ``weight`` is an expression over ``source`` and ``source_size``; null and negative weights are
    treated as 0. Each source is capped at ``max_epochs`` times its size and contributes exactly its
    target word count. The result is deterministic for a given seed, regardless of row order or
    partitioning.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Rows are deduplicated on all three columns, so rows
    that differ remain separate documents even with null or duplicate ids. Other columns are
    ignored. Empty input produces an empty mix.
    """
    source = F.col("source").cast("string")
    sizes = docs.select(
        _document_key().alias("document"),
        "doc_id",
        source.alias("source"),
        F.coalesce(F.md5(source), F.lit("")).alias("source_key"),
        word_count(text_or_empty()).alias("size"),
    )
    sizes = materialize(sizes.distinct(), "mix-sizes")
    quotas = (
        _allocate_source_budgets(sizes, weight, budget, max_epochs)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.expr(f"(quota + {block_size - 1}) div {block_size}"))
    )
    targets, metrics = materialize_with_metrics(
        quotas, "mix-targets", sources=F.count("*"), blocks=F.sum("blocks")
    )
    source_stats = targets.drop("source")
    sizes = lookup(
        sizes,
        source_stats,
        "source_key",
        small=fits_broadcast(source_stats, metrics["sources"]),
    )
    slots = materialize(
        _build_schedule(targets, metrics["sources"], metrics["blocks"] or 1),
        "mix-slots",
    )
    chunks = slots.join(
        _build_shuffled_blocks(sizes, block_size, seed), ["source_key", "block"]
    )
    return Mix(
        sizes, targets.drop("source_key"), materialize(chunks.drop("source_key"), "mix")
    )
