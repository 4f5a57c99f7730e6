"""Build the match table: search for candidates, profile only those entities, then join and score in one stage."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    xxhash64,
)

from placeknot.conventions import EXT_ID_STEP, LABEL_STEP, LAST_CLASS_STEP
from placeknot.functions.ids import NO_EXT_ID, place_key, compute_shard_id
from placeknot.functions.text import TextNormalizer, fold, to_delimited_string
from placeknot.graph.model import Graph
from placeknot.graph.profiles import LIST_FIELDS, profile_entities
from placeknot.graph.rules import read_rules
from placeknot.matching import scoring
from placeknot.matching.index import SearchIndex
from placeknot.matching.lookups import (
    ListLookup,
    alias_lookup,
    ext_id_lookup,
    with_lookup_results,
    with_lookup_lists,
    with_lookup_keys,
)
from placeknot.matching.search import (
    DescribedIndex,
    SearchMethod,
    all_targets,
    prefilter_graph,
    count_target_hits,
)
from placeknot.operators.joins import with_membership
from placeknot.operators.lineage import materialize
from placeknot.sources.inputs import flagged_countries

HIGH_CONFIDENCE_SCORE = 100
ALWAYS_SEARCH_LABELS = "always_search_labels"
# Above this count, the places cover so much of the graph that prefiltering it saves nothing.
SMALL_PLACE_COUNT = 100_000

_PLACE_TEXT_COLUMNS = (
    "place_name",
    "name_alt",
    "ls_name",
    "country",
    "province",
    "link",
)
# Match table columns, in order: delivery metadata, place, entity, pair, name similarities and run timestamp.
MATCH_COLUMNS = (
    "row_id",
    "shard",
    "fid",
    "place_key",
    *_PLACE_TEXT_COLUMNS,
    "ext_id",
    "scale_rank",
    "label_rank",
    "nat_scale",
    "entity",
    "entity_label",
    "name_ru",
    "description",
    "entity_country",
    "entity_types",
    "entity_ext_ids",
    "entity_aliases",
    "population",
    "has_sister_city",
    "page_en",
    "page_es",
    "page_ru",
    "page_zh",
    "page_ceb",
    "step",
    "radius_km",
    "distance_km",
    "score",
    "name_status",
    "ext_id_status",
    "link_status",
    "in_aliases",
    *scoring.SIMILARITY_FEATURES,
    "written_at",
)
_PLACE_FIELDS = (
    "fid",
    *_PLACE_TEXT_COLUMNS,
    "ext_id_raw",
    "scale_rank",
    "label_rank",
    "nat_scale",
    "lon",
    "lat",
)
_SCORED_FIELDS = (*scoring.NAME_FIELDS, *scoring.EVIDENCE_FIELDS)
_DETAIL_FIELDS = (*LIST_FIELDS, "description", "population")


def gate_step(ext_id_column: str = "ext_id") -> Column:
    """Return the last step before the label search. Only candidates first found at this step can skip that search."""
    return expr(
        f"IF({ext_id_column} <=> '{NO_EXT_ID}', {LAST_CLASS_STEP}, {EXT_ID_STEP})"
    )


def to_match_schema(scored: DataFrame) -> DataFrame:
    """Project scored pairs with full entity profiles to the match table schema. Missing text becomes ''."""
    derived_columns = {
        "row_id": xxhash64("fid", "entity"),
        "shard": compute_shard_id(),
        **{column: coalesce(column, lit("")) for column in _PLACE_TEXT_COLUMNS},
        "place_key": place_key(),
        "scale_rank": col("scale_rank").cast("string"),
        "entity_country": col("countries"),
        **{f"entity_{field}": to_delimited_string(field) for field in LIST_FIELDS},
        "written_at": current_timestamp(),
    }
    return scored.withColumns(derived_columns).select(*MATCH_COLUMNS)


@dataclass(frozen=True)
class Candidates:
    """A set of `places` and their candidate `targets`, which join to about `n_pairs` pairs.

    The pair count grows with the product of both sides' densities, so pairs are never persisted or shuffled. They are
    recomputed from the two sides on each use, in the stage that scores them.
    """

    places: DataFrame
    targets: DescribedIndex
    lookups: list[ListLookup]
    n_pairs: int

    @property
    def details(self) -> DataFrame:
        """The profile of each candidate entity."""
        return self.targets.profiles

    @property
    def pairs(self) -> DataFrame:
        """The candidate pairs from all nine steps, with the place and entity columns needed for scoring."""
        return self._described().drop(*_DETAIL_FIELDS)

    def gated(self) -> "Candidates":
        """Return a copy in which places that can skip the label search are flagged `convinced`."""
        # Unlike the `gate_step` check, each of these predicates reads one side only, so it is pushed below the join.
        method_filter = f"method = IF(ext_id = '{NO_EXT_ID}', {SearchMethod.CLASS:d}, {SearchMethod.EXT_ID:d})"
        eligible = self.pairs.filter(
            f"{method_filter} AND step IN ({LAST_CLASS_STEP}, {EXT_ID_STEP}) AND NOT always_by_label"
        )
        high_confidence = scoring.with_score(
            eligible.filter(col("step") == gate_step())
        ).filter(f"score >= {HIGH_CONFIDENCE_SCORE}")
        return replace(
            self,
            places=materialize(
                with_membership(
                    self.places, "fid", high_confidence[["fid"]], "convinced"
                )
            ),
        )

    def part(self, condition: Column, n_batches: int) -> "Candidates":
        """Filter the places by `condition`, which should select one of `n_batches` batches of roughly equal size."""
        return replace(
            self,
            places=self.places.filter(condition),
            n_pairs=self.n_pairs // n_batches,
        )

    def scored(self) -> DataFrame:
        """Return the pairs with their score and its terms, excluding pairs from skipped label searches."""
        return scoring.with_score(
            self._described().filter(f"step < {LABEL_STEP} OR NOT convinced")
        )

    def match_table(self) -> DataFrame:
        """Return the scored pairs in the match table schema."""
        return to_match_schema(self.scored())

    def _described(self) -> DataFrame:
        return with_lookup_results(
            self.targets.pairs(self.places, self.n_pairs), self.lookups
        )


@dataclass(frozen=True)
class Matcher:
    """Matches any number of sets of places against a graph indexed once. `spell` normalizes names for scoring."""

    graph: Graph
    index: SearchIndex
    label_countries: DataFrame
    spell: TextNormalizer = fold

    @classmethod
    def prepare(
        cls,
        graph: Graph,
        rules: DataFrame,
        label_countries: DataFrame | None = None,
        only_for: DataFrame | None = None,
    ) -> "Matcher":
        """Build a matcher. Places in `label_countries`, a single-column table, are always searched by label.

        With `only_for`, the index may cover only those places' candidates, so the matcher must not be used for others.
        """
        if label_countries is None:
            label_countries = graph.spark.range(0).selectExpr("'' AS country")
        should_prefilter = (
            only_for is not None and only_for.count() <= SMALL_PLACE_COUNT
        )
        search_graph = prefilter_graph(graph, only_for) if should_prefilter else graph
        return cls(
            graph,
            SearchIndex.build(search_graph, all_targets(search_graph, rules)),
            label_countries,
        )

    @classmethod
    def read(
        cls, spark: SparkSession, input_dir: str, only_for: DataFrame | None = None
    ) -> "Matcher":
        label_countries = flagged_countries(spark, input_dir, ALWAYS_SEARCH_LABELS)
        return cls.prepare(
            Graph.read(spark, input_dir),
            read_rules(spark, input_dir),
            label_countries,
            only_for,
        )

    def candidates(self, places: DataFrame) -> Candidates:
        """Find candidate entities for the places, and profile only those entities."""
        places = places.filter("fid IS NOT NULL").select(*_PLACE_FIELDS)
        hit_counts = materialize(count_target_hits(places, self.index))
        entities = materialize(hit_counts.select("entity").distinct())
        profiles = materialize(
            profile_entities(
                self.graph, entities, (*_SCORED_FIELDS, *_DETAIL_FIELDS), counted=True
            )
        )
        lookups = [
            alias_lookup(profiles.select("entity", explode("aliases")), self.spell),
            ext_id_lookup(profiles.select("entity", explode("ext_ids"))),
        ]
        flagged = with_membership(
            places, "country", self.label_countries, "always_by_label"
        )
        keyed_places = materialize(
            with_lookup_keys(scoring.with_spellings(flagged, self.spell), lookups)
        )
        enriched_profiles = with_lookup_lists(
            scoring.with_spellings(profiles, self.spell), lookups
        )
        n_pairs = hit_counts.selectExpr("sum(count)").first()[0] or 0
        return Candidates(
            keyed_places,
            DescribedIndex.build(self.index, hit_counts, enriched_profiles),
            lookups,
            n_pairs,
        ).gated()

    def match_table(self, places: DataFrame) -> DataFrame:
        """Return one row per place and candidate, in the schema used for storage, ranking and export."""
        return self.candidates(places).match_table()
