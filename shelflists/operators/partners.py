"""Compute exact co-occurrence counts without enumerating every pair in a very large group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.operators.joins import fits_broadcast, lookup, shuffle_partition_count
from shelflists.operators.ranking import first_k, salted_top_k, top_k
from shelflists.sources.scratch import materialize, materialize_with_count

# Borrowers with more distinct titles than this are excluded from direct pair enumeration.
HEAVY_BORROWER_TITLES = 500

_BLOCK_MEMBERS = 256


def count_shared_groups(
    memberships: DataFrame, group_col: str, member_col: str, max_rows: int
) -> DataFrame:
    """Count the groups ``shared`` by each co-occurring pair of members ``low`` <= ``high``.

    ``memberships`` must be distinct and have at most ``max_rows`` rows. Groups are split into small
    blocks. Each block pair is joined once on its own key, so no task receives a whole large group.
    """
    block_counts = memberships.groupBy(group_col).agg(
        F.ceil(F.count("*") / _BLOCK_MEMBERS).alias("blocks")
    )
    blocks = (
        lookup(
            memberships,
            block_counts,
            group_col,
            small=fits_broadcast(block_counts, max_rows),
        )
        .groupBy(
            group_col, "blocks", F.pmod(F.xxhash64(member_col), "blocks").alias("block")
        )
        .agg(F.collect_list(member_col).alias("members"))
    )
    join_keys = [group_col, "first", "second"]
    later_blocks = F.explode(F.sequence("block", F.col("blocks") - 1))
    earlier_blocks = F.explode(F.sequence(F.lit(0), "block"))
    left = blocks.select(group_col, "block", later_blocks, "members").toDF(
        *join_keys, "ones"
    )
    right = blocks.select(group_col, earlier_blocks, "block", "members").toDF(
        *join_keys, "others"
    )
    return (
        left.repartition(shuffle_partition_count(memberships.sparkSession), *join_keys)
        .join(right, join_keys)
        .select(
            F.explode("ones").alias("one"), "others", F.expr("first < second AS across")
        )
        .select("one", F.explode("others").alias("other"), "across")
        .filter("across OR one <= other")
        .groupBy(
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each (``low``, ``high``) pair in both directions, and self-pairs only once."""
    exploded = pairs.select(
        "*", F.posexplode(F.array("low", "high")).alias("flipped", source_col)
    )
    target = F.when(F.col("flipped") == 0, F.col("high")).otherwise(F.col("low"))
    is_distinct = (F.col("flipped") == 0) | (F.col("low") != F.col("high"))
    return exploded.filter(is_distinct).select(
        source_col, target.alias(target_col), "borrowers"
    )


def _count_light_borrower_pairs(borrower_titles: DataFrame) -> DataFrame:
    """Count ``borrowers`` per title pair, assuming each borrower has few titles."""
    baskets = borrower_titles.groupBy("usr").agg(
        F.collect_list("record").alias("titles")
    )
    return (
        baskets.select(F.explode("titles").alias("low"), "titles")
        .select("low", F.explode("titles").alias("high"))
        .filter(F.col("low") < F.col("high"))
        .groupBy("low", "high")
        .agg(F.count("*").alias("borrowers"))
    )


class _MaterializedTable:
    """A materialized DataFrame with its row count and broadcast eligibility."""

    def __init__(self, df: DataFrame, label: str) -> None:
        self.rows, self.size = materialize_with_count(df, label)
        self.small = fits_broadcast(self.rows, self.size)


class _HeavyBorrowers:
    """Compute the contribution of heavy borrowers to the co-occurrence counts.

    Titles with the same set of heavy borrowers form an equivalence class (``kind``), identified by
    its highest record id. Pairs are counted between classes, so one borrower of a million titles
    produces a single class. Each class's most active borrower is excluded from pair enumeration
    and added back through a lookup join.
    """

    def __init__(self, borrower_titles: DataFrame) -> None:
        """Build the classes from rows of ``usr``, ``record`` and the borrower's ``titles`` count."""
        borrower_titles = materialize(borrower_titles, "heavy-loans")

        # Two 64-bit hashes identify a set of borrowers without collecting it in one task.
        hash_exprs = {
            f"digest_{n}": F.bit_xor(F.xxhash64(F.lit(n), "usr")) for n in (1, 2)
        }
        signatures = borrower_titles.groupBy("record").agg(
            F.max(F.struct("titles", "usr")).alias("busiest"),
            *(expr.alias(name) for name, expr in hash_exprs.items()),
        )
        signatures = _MaterializedTable(signatures, "signatures")
        class_ids = signatures.rows.groupBy(*hash_exprs).agg(
            F.max("record").alias("kind")
        )
        classes = lookup(
            signatures.rows, class_ids, list(hash_exprs), small=signatures.small
        )
        self._kinds = _MaterializedTable(
            classes.select("record", "kind", "busiest"), "kinds"
        )

        representatives = self._kinds.rows.filter(F.col("record") == F.col("kind"))
        members = lookup(
            borrower_titles, representatives, "record", small=self._kinds.small
        )
        is_paired = (F.col("usr") != F.col("busiest.usr")).alias("paired")
        self._members = _MaterializedTable(
            members.select("kind", "usr", is_paired), "kind-members"
        )
        class_pairs = count_shared_groups(
            self._members.rows.filter("paired"), "usr", "kind", self._members.size
        )
        self._met = _MaterializedTable(class_pairs, "kind-pairs")

    def _with_busiest(self, pairs: DataFrame) -> DataFrame:
        """Add both titles' classes and count any shared borrower excluded from pair enumeration.

        Of the two titles' most active borrowers, only the less active one can have borrowed both.
        """
        df = pairs
        for side in ("low", "high"):
            classes = self._kinds.rows.toDF(side, f"{side}_kind", f"{side}_busiest")
            df = lookup(df, classes, side, "left", small=self._kinds.small, like=pairs)
        less_active = F.least("low_busiest", "high_busiest")
        other_class = F.when(less_active == F.col("low_busiest"), F.col("high_kind"))
        join_keys = {
            "usr": less_active["usr"],
            "kind": other_class.otherwise(F.col("low_kind")),
        }
        df = materialize(df.withColumns(join_keys), "title-pairs")
        df = lookup(
            df, self._members.rows, list(join_keys), "left", small=self._members.small
        )
        borrowed_both = F.col("paired").isNotNull().cast("long")
        return df.withColumn("borrowers", F.col("borrowers") + borrowed_both).drop(
            *join_keys
        )

    def added_to(self, pairs: DataFrame) -> DataFrame:
        """Add shared heavy borrowers to the count of each (``low``, ``high``) title pair."""
        class_cols = ("low_kind", "high_kind")
        join_keys = {
            "first_kind": F.least(*class_cols),
            "last_kind": F.greatest(*class_cols),
        }
        both_heavy = F.col("low_kind").isNotNull() & F.col("high_kind").isNotNull()
        df = self._with_busiest(pairs).withColumns(join_keys)
        class_pairs = self._met.rows.toDF(*join_keys, "shared")
        df = lookup(df, class_pairs, list(join_keys), "left", small=self._met.small)
        borrowers = F.col("borrowers") + F.coalesce(
            F.when(both_heavy, F.col("shared")), F.lit(0)
        )
        return df.select("low", "high", borrowers.alias("borrowers"))

    def best_partners(self, k: int) -> DataFrame:
        """Return candidates for each title's top ``k`` co-borrowed titles, by heavy borrowers only."""
        pair_counts = self._with_busiest(
            self._met.rows.withColumnRenamed("shared", "borrowers")
        )
        related = _symmetrize_pairs(
            pair_counts.filter(F.col("borrowers") > 1), "kind", "other_kind"
        )

        # Ties go to the higher record id, so only a class's highest ids can reach the top k.
        # Keep k + 1 because self-pairs are removed afterwards.
        limit = k + 1
        related = salted_top_k(
            related, ["kind"], [F.desc("borrowers"), F.desc("other_kind")], limit
        )
        top_records = salted_top_k(
            self._kinds.rows, ["kind"], [F.desc("record")], limit
        )
        top_records = top_records.select("kind", "record").toDF(
            "other_kind", "other_record"
        )
        candidates = lookup(
            related.drop("rank"), top_records, "other_kind", small=self._kinds.small
        )
        candidates = first_k(
            candidates, ["kind"], [F.desc("borrowers"), F.desc("other_record")], limit
        )
        co_borrowed = lookup(self._kinds.rows, candidates, "kind", small=False)
        co_borrowed = co_borrowed.filter(F.col("record") != F.col("other_record"))
        return co_borrowed.select("record", "other_record", "borrowers")


def top_co_borrowed(
    borrower_titles: DataFrame, k: int, heavy_titles: int = HEAVY_BORROWER_TITLES
) -> DataFrame:
    """Return each ``record``'s top ``k`` titles (``other_record``) by shared ``borrowers``.

    ``borrower_titles`` holds distinct (``usr``, ``record``) pairs and is read several times. A pair
    of titles needs at least two shared borrowers, so single-borrower titles are dropped first.
    Every borrower is counted: ``heavy_titles`` only selects which of two exact methods is used.
    """
    borrower_counts = borrower_titles.groupBy("record").count()
    shared = _MaterializedTable(
        borrower_counts.filter(F.col("count") > 1).select("record"), "shared-titles"
    )
    borrower_titles = lookup(
        borrower_titles, shared.rows, "record", "left_semi", small=shared.small
    )
    if not shared.small:
        borrower_titles = materialize(borrower_titles, "shared-loans")
    title_counts = borrower_titles.groupBy("usr").agg(F.count("*").alias("titles"))
    heavy, n_heavy = materialize_with_count(
        title_counts.filter(F.col("titles") > heavy_titles), "heavy"
    )
    if n_heavy == 0:
        pairs = _count_light_borrower_pairs(borrower_titles).filter(
            F.col("borrowers") > 1
        )
        co_borrowed = _symmetrize_pairs(pairs, "record", "other_record")
    else:
        flagged = lookup(
            borrower_titles, heavy, "usr", "left", small=fits_broadcast(heavy, n_heavy)
        )
        heavy_counts = _HeavyBorrowers(flagged.filter(F.col("titles").isNotNull()))
        light_counts = materialize(
            _count_light_borrower_pairs(flagged.filter(F.col("titles").isNull())),
            "pairs",
        )
        pairs = heavy_counts.added_to(light_counts).filter(F.col("borrowers") > 1)
        co_borrowed = (
            _symmetrize_pairs(pairs, "record", "other_record")
            .unionByName(heavy_counts.best_partners(k))
            .groupBy("record", "other_record")
            .agg(F.max("borrowers").alias("borrowers"))
        )
    ranked = top_k(
        co_borrowed, ["record"], [F.desc("borrowers"), F.desc("other_record")], k
    )
    return ranked.select("record", "rank", "other_record", "borrowers")
