"""Heuristic quality rules, with failures stored as a bitmask. Uses built-in Spark functions only.

A single scan of the text computes the metrics and records which rules each document fails. A
policy is a mask over those bits, so applying, comparing and ablating policies needs no rescan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflists.llm.words import WORD_PATTERN, text_or_empty
from shelflists.sources.scratch import scratch_path, write_table

# Maps each rule name to its failure condition. A rule's position determines its bit, so append
# new rules at the end to keep existing metrics tables valid.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "short_lines": "n_words < 4 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to the rules in this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        """Return a predicate that is true for rows passing every rule in this policy."""
        return self.failures() == 0


BASE = Policy(1, ("too_short", "repeated_phrases"))
STANDARD = Policy(
    2,
    BASE.rules
    + (
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
    ),
)
STRICT = Policy(3, STANDARD.rules + ("short_lines", "unfinished_lines"))


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def build_trigram(word: Column, pos: Column) -> Column:
        phrase = F.concat_ws(" ", word, F.get(words, pos + 1), F.get(words, pos + 2))
        return F.struct(phrase.alias("phrase"), pos.alias("at"))

    return F.sort_array(F.transform(first_words, build_trigram))


def _repeated_word_count(trigrams: Column) -> Column:
    """Count the word positions covered by a repeated trigram. ``trigrams`` must be sorted."""

    def is_repeated(trigram: Column, index: Column) -> Column:
        before = F.get(trigrams, index - 1)
        after = F.get(trigrams, index + 1)
        return (trigram["phrase"] == before["phrase"]) | (
            trigram["phrase"] == after["phrase"]
        )

    positions = F.transform(
        F.filter(trigrams, is_repeated),
        lambda t: F.array(t["at"], t["at"] + 1, t["at"] + 2),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the rules, computed per row without a shuffle."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", _sorted_trigrams(words))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_word_count(F.col("windows")),
        "n_lines": F.size(lines),
        "n_finished_lines": F.regexp_count(
            text, F.lit(r"[.!?\"”。][ \t\r]*+(?:\n|\z)")
        ),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return tokenized_df.select(
        "doc_id", *(col.cast("long").alias(name) for name, col in metrics.items())
    )


def build_metrics_table(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each document's metrics and ``failure_bits`` to a new path (scratch space by default).

    Reads only ``doc_id`` and the full ``text``. Null or empty text gets 0 for every metric and
    fails only ``too_short``. A ratio exactly at its threshold passes. Each input row produces one
    output row, even if its id is null or duplicated, and empty input produces an empty table.
    """
    bits = (
        F.when(F.expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    )
    metrics_df = compute_quality_metrics(docs).withColumn(
        "failure_bits", sum(bits, F.lit(0)).cast("long")
    )
    return write_table(
        metrics_df, path or scratch_path(docs.sparkSession, "rule-ledger")
    )


def rule_names(bits: Column) -> Column:
    """Decode a bitmask into an array of rule names."""
    name_cols = (
        F.when(bits.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    )
    return F.array_compact(F.array(*name_cols))


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the policy's ``kept`` flag, ``policy_version`` and rejection ``reasons``."""
    return metrics_df.withColumns(
        {
            "kept": policy.accepts(),
            "policy_version": F.lit(policy.version),
            "reasons": F.array_join(rule_names(policy.failures()), ","),
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute each rule's impact under a policy, omitting rules that no document fails.

    ``decided_docs`` and ``decided_words`` count the documents and words whose outcome would flip
    if the rule were removed from or added to the policy. ``implies`` lists the other rules failed
    by all of its ``failed_docs``, and ``overlaps`` lists those failed by at least one.
    """
    bits, bit = F.col("failure_bits"), F.col("bit")
    counts_df = metrics_df.groupBy(bits).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_map = F.map_from_arrays(
        F.lit(list(RULE_BITS)), F.lit(list(RULE_BITS.values()))
    )
    exploded_df = counts_df.select("*", F.explode(rule_map).alias("rule", "bit"))
    passes_other_rules = policy.failures().bitwiseAND(F.bitwise_not(bit)) == 0
    return (
        exploded_df.filter(bits.bitwiseAND(bit) != 0)
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum("docs").alias("failed_docs"),
            F.sum(F.when(passes_other_rules, F.col("docs")).otherwise(0)).alias(
                "decided_docs"
            ),
            F.sum(F.when(passes_other_rules, F.col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            rule_names(F.bit_and(bits.bitwiseXOR(bit))).alias("implies"),
            rule_names(F.bit_or(bits.bitwiseXOR(bit))).alias("overlaps"),
        )
    )
