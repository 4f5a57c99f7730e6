"""Place-entity comparison features used to train the models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from placeknot.graph.model import Graph
from placeknot.matching import scoring
from placeknot.matching.lookups import alias_lookup, ext_id_lookup
from placeknot.matching.nearby import build_nearby_pairs


def build_comparison_pairs(places: DataFrame, graph: Graph) -> DataFrame:
    """Return all nearby pairs with their score features. `link` is moved to `known_link` to prevent label leakage."""
    masked_places = places.withColumns({"known_link": col("link"), "link": lit("")})
    fields = (*scoring.NAME_FIELDS, *scoring.EVIDENCE_FIELDS)
    pairs = build_nearby_pairs(
        masked_places,
        graph,
        fields,
        [alias_lookup(graph.aliases()), ext_id_lookup(graph.ext_ids())],
    )
    return scoring.apply_comparisons(
        pairs, scoring.names(), scoring.evidence_features()
    )
