"""Search-engine catalogue: which referrer host tokens count as engines and
which query-string prefix carries each engine's search words.

The catalogue is compiled into SQL literals (an array of names and a map of
prefixes), so Catalyst folds it into every expression instead of joining a
table per hit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# The three engines the report recognises out of the box, with the query-string
# prefix that carries each one's search words.
BUILTIN_ENGINES = (("google", "q="), ("bing", "q="), ("yahoo", "p="))

# Prefix of the shop's own on-site search parameter, tried after every engine.
SITE_SEARCH_PREFIX = "k="

# Engine domains are reported as the engine token followed by this suffix,
# whatever the referring host's real ending.
DOMAIN_SUFFIX = ".com"


def regex_literal(text: str) -> str:
    """Regex matching ``text`` literally."""
    return "".join(c if c.isalnum() or c == "_" else f"\\{c}" for c in text)


def sql_literal(text: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class EngineCatalog:
    """Ordered (engine token, keyword prefix) pairs plus the on-site prefix."""

    engines: tuple[tuple[str, str], ...] = BUILTIN_ENGINES
    site_prefix: str = SITE_SEARCH_PREFIX

    def __post_init__(self):
        names = [name for name, _ in self.engines]
        if len(set(names)) != len(names):
            raise ValueError("engine names must be unique")

    def prefix_groups(self) -> list[tuple[str, tuple[str, ...]]]:
        """Engines grouped by keyword prefix: (prefix, engine names)."""
        groups: dict[str, list[str]] = {}
        for name, prefix in self.engines:
            groups.setdefault(prefix, []).append(name)
        return [(prefix, tuple(names)) for prefix, names in groups.items()]

    @classmethod
    def from_table(cls, table: DataFrame, site_prefix: str = SITE_SEARCH_PREFIX) -> "EngineCatalog":
        """Build a catalogue from a table with columns ``engine`` and ``keyword_param``.

        The table is a lookup list that becomes part of the query's text, so
        all of it passes through the driver. Repeated rows count once.
        """
        rows = table.select("engine", "keyword_param").distinct().collect()
        # Pieces are tried in the order they appear in the referrer, so the
        # catalogue's own order does not matter; sort for a stable plan.
        engines = tuple(sorted((r["engine"].lower(), r["keyword_param"]) for r in rows))
        return cls(engines=engines, site_prefix=site_prefix)


DEFAULT_CATALOG = EngineCatalog()
