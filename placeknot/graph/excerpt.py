"""A subgraph that is computed once and shared by several queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placeknot.graph.model import Graph


class Excerpt(Graph):
    """A graph view that reuses the precomputed `classes` under `roots`, with `tables` overriding the base tables."""

    def __init__(
        self,
        graph: Graph,
        roots: Sequence[str],
        classes: DataFrame,
        tables: Mapping[str, DataFrame],
    ):
        super().__init__(
            graph.spark,
            lambda name: tables[name] if name in tables else graph.rows(name),
            part_of=graph,
        )
        self._roots, self._classes = roots, classes

    @classmethod
    def under(cls, graph: Graph, roots: Sequence[str]) -> "Excerpt":
        """Return a view of the full graph, with the classes under all `roots` precomputed in a single traversal."""
        return cls(graph, roots, graph.classes_under(roots), {})

    def with_tables(self, **tables: DataFrame) -> "Excerpt":
        """Return a view with the same class hierarchy and the given tables overridden."""
        return Excerpt(self, self._roots, self._classes, tables)

    def classes_under(self, roots: Sequence[str] | DataFrame) -> DataFrame:
        if isinstance(roots, DataFrame) or not set(roots) <= set(self._roots):
            return super().classes_under(roots)
        return self._classes.filter(col("root_class").isin(*roots))
