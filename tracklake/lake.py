"""Directory layout and catalog registration for a data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tracklake.schemas import BRONZE_SCHEMA, DAY, SILVER_SCHEMA
from tracklake.sources import catalog
from tracklake.sources.filesystem import Location
from tracklake.sources.table import Table

# Catalog table name for each layer.
TABLE_NAMES = {"bronze": "playlists", "silver": "tracks"}


@dataclass(frozen=True)
class Lake:
    """A root directory containing ``landing``, ``bronze``, ``silver`` and auxiliary tables.

    If ``name`` is set, the layers are also registered in the catalog as
    ``<name>_bronze.playlists`` and ``<name>_silver.tracks``.
    """

    spark: SparkSession
    root: str
    name: str | None = None

    @property
    def landing(self) -> str:
        return self.path("landing")

    @property
    def bronze(self) -> Table:
        return self.table("bronze")

    @property
    def silver(self) -> Table:
        return self.table("silver")

    def path(self, subpath: str) -> str:
        return f"{self.root.rstrip('/')}/{subpath}"

    def table(self, subpath: str, partition_column: str | None = DAY) -> Table:
        return Table(self.spark, self.path(subpath), partition_column)

    def create(self) -> "Lake":
        """Create the landing directory and empty bronze and silver tables if they do not exist."""
        Location.of(self.spark, self.landing).make_folder()
        self.bronze.create(BRONZE_SCHEMA)
        self.silver.create(SILVER_SCHEMA)
        return self

    def database(self, layer: str) -> str:
        if self.name is None:
            raise ValueError("only a lake with a name is known to the catalog")
        return f"{self.name}_{layer}"

    def table_name(self, layer: str) -> str:
        return catalog.qualify_table_name(self.database(layer), TABLE_NAMES[layer])

    def register(self, layer: str) -> None:
        """Create or update a layer's catalog entry."""
        database_path = self.path(f"databases/{layer}")
        catalog.register(
            self.table(layer), self.database(layer), TABLE_NAMES[layer], database_path
        )

    def sync_catalog(self) -> None:
        """Register both layers if the lake has a name."""
        if self.name is not None:
            for layer in TABLE_NAMES:
                self.register(layer)
