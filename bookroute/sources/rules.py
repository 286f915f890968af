"""Routing rule lists and membership tests against them.

The lists are configuration (a few hundred entries). After one count checks
their size, they are held as literal sets, so a membership test compiles to
a hash-set lookup inside whole-stage code generation with no join at all.
Lists above the bound fall back to joins against the rule table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookroute.schema import ALLOWED_AGENT, CORPORATE_DENY, KEY_ACCOUNT, STATUS_EXCLUDE

# Rule lists are configuration; above this many entries the membership joins
# fall back to Spark's own join choice instead of a broadcast hint.
MAX_BROADCAST_RULES = 100_000


@dataclass
class RuleLists:
    """The four rule lists of a ``routing_rules`` table.

    Values are compared exactly as written; repeats are harmless because each
    list is made distinct before it is joined.
    """

    rules: DataFrame
    broadcast_ok: bool
    literal: dict[str, list[str]] | None = None

    @classmethod
    def from_table(cls, rules: DataFrame) -> RuleLists:
        rules = rules.select("rule_id", "list_name", "value")
        # One bounded read: more entries than the bound means no inlining.
        entries = rules.select("list_name", "value").limit(MAX_BROADCAST_RULES + 1).collect()
        if len(entries) > MAX_BROADCAST_RULES:
            return cls(rules=rules, broadcast_ok=False)
        lists: dict[str, set[str]] = {}
        for r in entries:
            if r.value is not None:
                lists.setdefault(r.list_name, set()).add(r.value)
        return cls(rules=rules, broadcast_ok=True, literal={k: sorted(v) for k, v in lists.items()})

    def contains(self, list_name: str, on: Column | str) -> Column | None:
        """Membership of ``on`` in a list as a literal-set test, when inlined."""
        if self.literal is None:
            return None
        on = F.col(on) if isinstance(on, str) else on
        values = self.literal.get(list_name, [])
        return on.isin(*values) if values else F.lit(False)

    def values(self, list_name: str) -> DataFrame:
        """Distinct values of one list, as a one-column DataFrame ``value``."""
        df = self.rules.where(F.col("list_name") == list_name).select("value").distinct()
        return F.broadcast(df) if self.broadcast_ok else df

    def flag(self, df: DataFrame, list_name: str, on: Column | str, name: str) -> DataFrame:
        """Add boolean column ``name``: whether ``on`` equals an entry of the list."""
        inline = self.contains(list_name, on)
        if inline is not None:
            return df.withColumn(name, F.coalesce(inline, F.lit(False)))
        on = F.col(on) if isinstance(on, str) else on
        marks = self.values(list_name).select(F.col("value").alias(f"_v_{name}"), F.lit(True).alias(f"_m_{name}"))
        out = df.join(marks, on == F.col(f"_v_{name}"), "left")
        return out.withColumn(name, F.coalesce(F.col(f"_m_{name}"), F.lit(False))).drop(
            f"_v_{name}", f"_m_{name}"
        )

    def status_exclude(self) -> DataFrame:
        return self.values(STATUS_EXCLUDE)

    def corporate_deny(self) -> DataFrame:
        return self.values(CORPORATE_DENY)

    def key_account(self) -> DataFrame:
        return self.values(KEY_ACCOUNT)

    def allowed_agent(self) -> DataFrame:
        return self.values(ALLOWED_AGENT)
