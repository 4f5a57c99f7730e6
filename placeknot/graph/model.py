"""The four knowledge graph tables and the common queries that jobs run on them."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from placeknot.conventions import Conventions
from placeknot.functions.geo import is_valid_point
from placeknot.operators.joins import make_id_joiner, skew_join
from placeknot.operators.reachability import reachable
from placeknot.sources.inputs import read_table
from placeknot.sources.literals import literal_table

PLACEHOLDER_EXT_IDS = ("0", "-1")
GRAPH_TABLES = ("claims", "entity_names", "sitelinks", "coords")


class Graph:
    """Access to the raw graph tables, which may contain duplicates. Query methods skip rows with a missing value."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        part_of: "Graph | None" = None,
    ):
        """`load_table`, for example `spark.table`, is called lazily to load each of GRAPH_TABLES by name."""
        self.spark = spark
        self.conventions = Conventions.of(spark)
        self._open_table = cache(load_table)
        self._part_of = part_of

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Graph":
        return cls(spark, partial(read_table, spark, input_dir))

    def about(self, entities: DataFrame) -> "Graph":
        """Return the subgraph for a materialized DataFrame of entities, keeping the full class hierarchy."""
        filter_to_entities = make_id_joiner(entities, "entity", "left_semi")
        return Graph(
            self.spark,
            lambda table: filter_to_entities(self._open_table(table)),
            part_of=self,
        )

    def rows(self, table: str, condition: str = "true") -> DataFrame:
        """Return the rows of a table that have a non-null entity and satisfy a SQL condition."""
        # Spark infers the not-null filter from joins for only some scans. Applying it to all enables exchange reuse.
        return self._open_table(table).filter(f"entity IS NOT NULL AND {condition}")

    def statements(self, *props: str, best: bool = False) -> DataFrame:
        """Return the claims with the given props, or with any if none are given. `best` keeps only best-rank claims."""
        claims = self.rows(
            "claims", "obj <> '' AND claim_rank = 'best'" if best else "obj <> ''"
        )
        return claims.filter(col("prop").isin(*props)) if props else claims

    def ext_ids(self) -> DataFrame:
        """Return the distinct (`entity`, `ext_id`) pairs from best-rank claims."""
        return (
            self.statements("ext_id", best=True)
            .selectExpr("entity", "obj AS ext_id")
            .distinct()
        )

    def real_ext_ids(self) -> DataFrame:
        """Return `ext_ids` without the placeholder values that mean "unknown"."""
        return self.ext_ids().filter(~col("ext_id").isin(*PLACEHOLDER_EXT_IDS))

    def aliases(self) -> DataFrame:
        """Return the English aliases as (`entity`, `term`) rows."""
        return self.terms(["alt"], ["en"]).select("entity", "term")

    def terms(
        self, kinds: Sequence[str], languages: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the names of the given kinds (label, alt, description), optionally filtered by language."""
        terms = self.rows("entity_names", "term <> ''").filter(col("kind").isin(*kinds))
        return (
            terms if languages is None else terms.filter(col("lang").isin(*languages))
        )

    def labels(self, language: str = "en") -> DataFrame:
        """Return one `label` per entity in the given language, taking the smallest if there are several."""
        return (
            self.terms(["label"], [language])
            .groupBy("entity")
            .agg(expr("min(term) AS label"))
        )

    def with_label(self, df: DataFrame, id_column: str, label_column: str) -> DataFrame:
        """Add the English label of the entity in `id_column`, falling back to its id."""
        labelled = skew_join(
            df, self.labels().toDF(id_column, label_column), id_column, "left"
        )
        return labelled.withColumn(label_column, coalesce(label_column, id_column))

    def pages(self, sites: Sequence[str]) -> DataFrame:
        """Return the sitelinks to encyclopedia pages on the given sites."""
        return self.rows("sitelinks", "url <> ''").filter(col("site").isin(*sites))

    def points(self) -> DataFrame:
        """Return the distinct valid coordinates of each entity."""
        return self.rows("coords").filter(is_valid_point()).distinct()

    def located_entities(self) -> DataFrame:
        """Return the entities that have valid coordinates."""
        return self.rows("coords").filter(is_valid_point()).select("entity").distinct()

    def subclass_edges(self) -> DataFrame:
        """Return the class hierarchy as edges from child (`src`) to parent (`dst`)."""
        if self._part_of:
            return self._part_of.subclass_edges()
        return self.statements("subclass_of", best=True).selectExpr(
            "entity AS src", "obj AS dst"
        )

    def classes_under(self, roots: Sequence[str] | DataFrame) -> DataFrame:
        """Pair each `root_class` with itself and every descendant `class_id`.

        `roots` is a list or a single-column DataFrame. The result is materialized.
        """
        if not isinstance(roots, DataFrame):
            roots = literal_table(
                self.spark, [(root,) for root in roots], "root STRING"
            )
        return reachable(
            roots.toDF("root"), self.subclass_edges().toDF("dst", "src")
        ).toDF("root_class", "class_id")

    def instances_under(
        self, roots: Sequence[str] | DataFrame, best: bool = False
    ) -> DataFrame:
        """Return the instance_of claims whose class is a root or a descendant, once per matching `root_class`."""
        join_classes = make_id_joiner(
            self.classes_under(roots).toDF("root_class", "obj"), "obj"
        )
        return join_classes(self.statements("instance_of", best=best))

    def members(self, root: str, best: bool = False) -> DataFrame:
        """Return the distinct entities that are instances of `root` or any of its subclasses."""
        return self.instances_under([root], best).select("entity").distinct()

    def disambiguation_pages(self) -> DataFrame:
        """Return the entities that a best-rank claim classifies as disambiguation pages."""
        return self.members(self.conventions.disambiguation_class, best=True)
