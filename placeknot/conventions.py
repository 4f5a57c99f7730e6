"""Settings specific to a knowledge graph or gazetteer."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

LAST_CLASS_STEP, EXT_ID_STEP, LABEL_STEP = 7, 8, 9


@dataclass(frozen=True)
class Conventions:
    """Dataset settings, each configurable per session as `spark.placeknot.<field>`.

    `step_radii_km` has one radius per search step and is configured as a comma-separated list. `dense_region` is a SQL
    predicate on `lon` and `lat` that by default covers Europe and its neighbours. Inside it, the search radius of the
    class steps is limited to `dense_radius_km`.
    """

    address_prefix: str = "http://graph.example/entity/"
    disambiguation_class: str = "Q9"
    settlement_class: str = "Q10"
    step_radii_km: tuple[int, ...] = (150, 150, 120, 100, 100, 100, 100, 1200, 100)
    dense_region: str = "lon >= -10 AND lon <= 60 AND lat > 30"
    dense_radius_km: int = 50

    def __post_init__(self):
        class_radii = list(self.step_radii_km[:LAST_CLASS_STEP])
        # An entity is indexed under its lowest step only, so a later step must not have a larger radius.
        if len(self.step_radii_km) != LABEL_STEP or class_radii != sorted(
            class_radii, reverse=True
        ):
            raise ValueError(
                f"step_radii_km needs {LABEL_STEP} radii that do not grow up to step {LAST_CLASS_STEP}"
            )

    @classmethod
    def of(cls, spark: SparkSession) -> "Conventions":
        def parse_value(raw: str, field_type: type) -> object:
            return (
                field_type(raw)
                if field_type in (str, int)
                else tuple(map(int, raw.split(",")))
            )

        overrides = {
            field: spark.conf.get(f"spark.placeknot.{field.name}", None)
            for field in fields(cls)
        }
        return cls(
            **{
                field.name: parse_value(raw, field.type)
                for field, raw in overrides.items()
                if raw is not None
            }
        )
