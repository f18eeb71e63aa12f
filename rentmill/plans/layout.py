"""Model definitions for the derived warehouse tables: storage location and transformation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rentmill.plans import gold
from rentmill.plans.silver import LINEAGE, VALIDITY_FLAGS, silver_rows
from rentmill.sources.warehouse import Batch, Table, Warehouse
from rentmill.workspace import releasing_snapshots

LAYERS = ("bronze", "silver", "gold", "quality")


@dataclass(frozen=True)
class Model:
    """A table derived entirely from its upstream layer."""

    layer: str
    name: str
    build: Callable[[DataFrame], DataFrame]
    required_columns: tuple[str, ...]
    presentation_order: tuple[str, ...] = ()

    def table(self, warehouse: Warehouse) -> Table:
        """Return the model's table in ``warehouse``."""
        return warehouse.table(self.layer, self.name)

    def rebuild(
        self, source: DataFrame, warehouse: Warehouse, batch: Batch | None = None
    ) -> None:
        """Build the model from ``source`` and overwrite its table."""
        with releasing_snapshots(warehouse.spark):
            self.table(warehouse).replace(self.build(source), batch)


SILVER_MODEL = Model(
    "silver",
    "silver_rentals",
    silver_rows,
    (*LINEAGE, "weekly_rent", "locality", *VALIDITY_FLAGS),
)
SUBURB_MODEL = Model(
    "gold",
    "gold_suburb_summary",
    gold.suburb_summary,
    gold.SUBURB_COLUMNS,
    presentation_order=("-avg_weekly_rent", "state", "locality"),
)
PROPERTY_TYPE_MODEL = Model(
    "gold",
    "gold_property_type",
    gold.property_type_summary,
    gold.PROPERTY_TYPE_COLUMNS,
    presentation_order=("state", "-avg_weekly_rent", "property_type"),
)
STATE_MODEL = Model(
    "gold",
    "gold_state_summary",
    gold.state_summary,
    gold.STATE_COLUMNS,
    presentation_order=("-avg_weekly_rent", "state"),
)
GOLD_MODELS = (SUBURB_MODEL, PROPERTY_TYPE_MODEL, STATE_MODEL)


def bronze_table(warehouse: Warehouse) -> Table:
    """Return the Bronze landing table for listings in ``warehouse``."""
    return warehouse.table("bronze", "bronze_rentals")
