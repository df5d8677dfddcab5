"""Data lake layout under a single storage root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from kerbline.sources.storage import StoragePath
from kerbline.sources.tables import open_database
from kerbline.sources.versions import current_version


@dataclass(frozen=True)
class Lake:
    """Storage paths and table names for one deployment."""

    root: str
    database: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str | None = None) -> Lake:
        """Register the tables under ``root`` in the session's catalog."""
        return cls(root, open_database(spark, f"{root}/tables", database))

    @classmethod
    def reopen(
        cls, spark: SparkSession, root: str, database: str | None = None
    ) -> Lake:
        """Recover tables and published views using only the files under ``root``, without modifying them.

        Raises ``FileNotFoundError`` if the root contains no tables.
        """
        tables_path = StoragePath(spark, f"{root}/tables")
        if not any(
            current_version(spark, f"{tables_path}/{name}")
            for name in tables_path.names()
        ):
            raise FileNotFoundError(f"no tables are stored under {root}")
        return cls.open(spark, root, database)

    @property
    def roles(self) -> dict[str, str]:
        """Names of the three tables maintained by the hourly run, keyed by role."""
        return {
            "history": self.history,
            "inventory": self.inventory,
            "enriched": self.enriched,
        }

    @property
    def raw_events(self) -> str:
        return f"{self.root}/raw/events"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/raw/inventory"

    @property
    def leases(self) -> str:
        return f"{self.root}/leases"

    @property
    def history(self) -> str:
        return self.table("occupancy")

    @property
    def inventory(self) -> str:
        return self.table("inventory")

    @property
    def enriched(self) -> str:
        return self.table("enriched_occupancy")

    @property
    def current_state(self) -> str:
        return self.table("current_state")

    @property
    def history_checkpoint(self) -> str:
        """Checkpoint shared by all jobs that stream raw events into the history, so one can resume from another."""
        return self.checkpoint("history")

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"
