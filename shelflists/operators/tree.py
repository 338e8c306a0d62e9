"""Organisation hierarchy and the joins that roll rows up to ancestor units.

A unit's *scope* is the unit and all its descendants. Equivalently, a library belongs to its own
scope and those of its ancestors, so one ancestor array per unit supports every scope lookup.
A *system* is a unit that has children.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.functions.availability import null_to_false
from shelflists.operators.joins import fits_broadcast, lookup
from shelflists.sources.scratch import materialize_with_metrics

# Each iteration concatenates this many paths, so n iterations reach a depth of 10 ** n.
_extend_paths = 10


def _lengthen(paths: DataFrame) -> DataFrame:
    """Extend each ancestor path by self-joining on its next ancestor.

    ``beyond`` is the next ancestor to visit. It becomes null at the end of a path or on a cycle.
    """
    aliases = [f"leg_{i}" for i in range(_extend_paths)]
    joins = (
        f"LEFT JOIN {{paths}} {b} ON {b}.org_id = {a}.beyond"
        for a, b in pairwise(aliases)
    )
    scope_exprs = (f"coalesce({alias}.scopes, array())" for alias in aliases)
    extended = paths.sparkSession.sql(
        f"""
        SELECT leg_0.org_id, leg_0.parent_ou, leg_0.is_system, {aliases[-1]}.beyond,
               array_distinct(concat({", ".join(scope_exprs)})) AS scopes
        FROM {{paths}} leg_0 {" ".join(joins)}
        """,
        paths=paths,
    )
    next_id = F.col("beyond")
    return extended.withColumn(
        "beyond", F.when(~F.array_contains("scopes", next_id), next_id)
    )


@dataclass(frozen=True)
class OrgTree:
    """Ancestor paths for all units. Supports cycles, missing parents and multiple roots.

    ``lineage`` has ``org_id``, ``parent_ou``, ``is_system`` and ``scopes`` (the unit followed by
    its ancestors, nearest first). ``small`` is true if its measured size allows a broadcast.
    """

    lineage: DataFrame
    units: int
    small: bool

    @classmethod
    def expand(cls, org_unit: DataFrame) -> "OrgTree":
        """Build the tree by iteratively resolving parent links to any depth."""
        has_children = F.col("id").isin(org_unit.select("parent_ou"))
        paths = org_unit.select(
            F.col("id").alias("org_id"),
            "parent_ou",
            null_to_false(has_children).alias("is_system"),
            F.array("id").alias("scopes"),
            F.col("parent_ou").alias("beyond"),
        )
        while True:
            paths, metrics = materialize_with_metrics(
                _lengthen(paths),
                "org-tree",
                units=F.count("*"),
                pairs=F.sum(F.size("scopes")),
                unfinished=F.count("beyond"),
            )
            if not metrics["unfinished"]:
                lineage = paths.drop("beyond")
                return cls(
                    lineage,
                    metrics["units"],
                    fits_broadcast(lineage, metrics["pairs"] or 0),
                )

    def closure(self) -> DataFrame:
        """Return the closure table: ancestor ``scope_id``, descendant ``org_id`` and ``depth``."""
        pairs = self.lineage.select(
            "org_id", F.posexplode("scopes").alias("depth", "scope_id")
        )
        return pairs.select("scope_id", "org_id", F.col("depth").cast("long"))

    def attach(self, df: DataFrame, library_col: str, **columns: str) -> DataFrame:
        """Left-join lineage columns on ``library_col``, given as ``new_name="lineage_column"``.

        The added columns are null where the library is null or unknown.
        """
        lookup_df = self.lineage.select("org_id", *columns.values()).toDF(
            library_col, *columns
        )
        return lookup(df, lookup_df, library_col, "left", small=self.small)

    def flag_in_scope(
        self, df: DataFrame, library_col: str, flag_col: str
    ) -> DataFrame:
        """Add a boolean ``flag_col``, true where the row's library is within its ``scope_id``."""
        in_scope = null_to_false(F.array_contains(flag_col, F.col("scope_id")))
        return self.attach(df, library_col, **{flag_col: "scopes"}).withColumn(
            flag_col, in_scope
        )

    def in_scopes(self, df: DataFrame, library_col: str) -> DataFrame:
        """Expand each row to one row per ``scope_id`` containing its library."""
        return self._spread(df, library_col, self.lineage)

    def in_systems(self, df: DataFrame, library_col: str) -> DataFrame:
        """Expand each row to one row per system (``scope_id``) containing its library."""
        ancestors = F.array_remove("scopes", F.col("org_id"))
        systems = F.when(F.col("is_system"), F.col("scopes")).otherwise(ancestors)
        return self._spread(df, library_col, self.lineage.withColumn("scopes", systems))

    def _spread(self, df: DataFrame, library_col: str, lineage: DataFrame) -> DataFrame:
        memberships = lineage.select("org_id", F.explode("scopes")).toDF(
            library_col, "scope_id"
        )
        return lookup(df, memberships, library_col, small=self.small)
