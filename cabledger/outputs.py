"""Paths of the data layers that the batch jobs write under one output directory."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputPaths:
    """The output directory layout under ``root``."""

    root: str

    @property
    def archive(self) -> str:
        """Path to the raw archive of both feeds."""
        return f"{self.root}/parquet"

    @property
    def zone_lookup(self) -> str:
        """Path to the zone lookup used by the last monthly run, named as in a data directory."""
        return f"{self.root}/zone_lookup.parquet"

    @property
    def fact_trip(self) -> str:
        """Path to the trip fact table."""
        return f"{self.root}/report/fact_trip"

    @property
    def revenue_zones(self) -> str:
        """Path to the revenue report by zone name."""
        return f"{self.root}/report/revenue_zones"

    @property
    def revenue(self) -> str:
        """Path to the revenue report by location id."""
        return f"{self.root}/report/revenue"

    @property
    def file_summaries(self) -> str:
        """Path to the totals per archived file, used to build reports without rereading trips."""
        return f"{self.root}/summaries"

    @property
    def clean_trips(self) -> str:
        """Path to the cleaned trips and the trips rejected during cleaning."""
        return f"{self.root}/clean_trips"

    @property
    def star_model(self) -> str:
        """Path to the fact and dimension tables of the dashboard's star schema."""
        return f"{self.root}/star"

    @property
    def evolving(self) -> str:
        """Path to the raw tables with schema evolution, which keep every source column seen."""
        return f"{self.root}/evolving"

    @property
    def run_log(self) -> str:
        """Path to the log of scheduled run outcomes."""
        return f"{self.root}/runs"

    @property
    def views(self) -> dict[str, str]:
        """Paths of the tables that SQL queries can reference besides the trips, by view name."""
        names = ("fact_trip", "zone_lookup", "revenue_zones", "revenue")
        return {name: getattr(self, name) for name in names}

    def streamed(self, name: str) -> str:
        """Return the path to a streaming job's output table and checkpoint."""
        return f"{self.root}/stream/{name}"

    def warehouse(self, table: str) -> str:
        """Return the storage path for a warehouse table that a job has to create."""
        return f"{self.root}/warehouse/{table}"
