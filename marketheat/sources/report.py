"""Storage for the published report: sections with different schemas, overwritten together."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.errors import MissingTableError
from marketheat.sources.tables import Table


@dataclass(frozen=True)
class Report:
    """A table partitioned by ``section``, with each section's rows in a struct of the same name.

    Using a single table prevents partial overwrites and stale sections from earlier runs.
    """

    table: Table

    def publish(self, sections: Mapping[str, DataFrame]) -> None:
        """Overwrite the report with the given sections."""
        section_dfs = (
            df.select(F.lit(name).alias("section"), F.struct("*").alias(name))
            for name, df in sections.items()
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        self.table.overwrite(reduce(union_by_name, section_dfs))

    def has(self, name: str) -> bool:
        return self.table.has_partition(name)

    def section(self, name: str) -> DataFrame:
        """Read one section, raising ``MissingTableError`` if it does not exist."""
        if not self.has(name):
            raise MissingTableError(
                f"the report in {self.table.path} has no section {name}"
            )
        return self.table.read_partitions([name]).select(f"{name}.*")
