"""Inputs for a detail run: an order sheet and optional auxiliary tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detail import notes
from tallyhouse.detail.analysis import DetailAnalysis
from tallyhouse.detail.checks import preaggregate_orders
from tallyhouse.detail.cleaning import clean_orders
from tallyhouse.detail.products import load_catalog
from tallyhouse.detail.quality import raw_quality_profile
from tallyhouse.detail.traffic import load_traffic
from tallyhouse.operators.reshape import empty_table
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.publication import Publication
from tallyhouse.sources.tables import SCHEMAS, read_optional_table, read_table
from tallyhouse.storage import checkpoint_to_shared_folder

log = logging.getLogger(__name__)

AuxiliaryTableReader = Callable[[str], DataFrame | None]

_AUXILIARY_LOADERS = {"traffic_counts": load_traffic, "product_master": load_catalog}


@dataclass(frozen=True)
class DetailInputs:
    """A raw order sheet with its loaded traffic data and product catalog. Missing auxiliary tables are empty."""

    sheet: DataFrame
    traffic: DataFrame
    catalog: DataFrame

    @classmethod
    def of(
        cls, sheet: DataFrame, read_auxiliary: AuxiliaryTableReader = lambda name: None
    ) -> "DetailInputs":
        """Build the inputs. ``read_auxiliary`` returns the raw ``traffic_counts`` or ``product_master``, or None.

        Missing or malformed auxiliary tables are skipped with a warning, since the sheet is useful without them.
        """
        return cls(
            sheet,
            *[
                _load_auxiliary_table(sheet.sparkSession, name, read_auxiliary)
                for name in _AUXILIARY_LOADERS
            ],
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "DetailInputs":
        """Read the inputs from a directory of Parquet tables."""
        return cls.of(
            read_table(spark, data_dir, "order_sheet"),
            partial(read_optional_table, spark, data_dir),
        )

    def cleaned_into(self, publication: Publication) -> DetailAnalysis:
        """Publish the cleaned orders and checkpoint the quality profile, typed traffic and aggregates for reuse."""
        orders = clean_orders(self.sheet)
        jobs = {
            "orders": lambda: publication.table("clean_orders", orders),
            "profile": lambda: checkpoint_to_shared_folder(
                raw_quality_profile(self.sheet)
            ),
            "traffic": lambda: checkpoint_to_shared_folder(self.traffic),
        }
        results = run_concurrently(publication.spark, jobs)
        order_aggregates = checkpoint_to_shared_folder(
            preaggregate_orders(results["orders"])
        )
        return DetailAnalysis(
            sheet=self.sheet, catalog=self.catalog, cells=order_aggregates, **results
        )

    def limitations(self) -> list[str]:
        """Return the caveats that apply to the results, based on the supplied tables and columns."""
        missing_columns = {
            column: impact
            for column, impact in notes.MISSING_COLUMN_NOTES.items()
            if column not in self.sheet.columns
        }
        return [
            *notes.GENERAL_LIMITATIONS,
            (
                notes.MISSING_TRAFFIC_NOTE
                if self.traffic.isEmpty()
                else notes.TRAFFIC_NOTE
            ),
            *([notes.MISSING_CATALOG_NOTE] if self.catalog.isEmpty() else []),
            *(
                f"The sheet has no {column} column, so {impact}."
                for column, impact in missing_columns.items()
            ),
        ]


def _load_auxiliary_table(
    spark: SparkSession, name: str, reader: AuxiliaryTableReader
) -> DataFrame:
    loader = _AUXILIARY_LOADERS[name]
    try:
        if (raw_df := reader(name)) is not None:
            return loader(raw_df)
        log.warning("Skipping %s: it was not supplied.", name)
    except (AnalysisException, ValueError) as error:
        log.warning("Skipping %s: %s", name, str(error).splitlines()[0])
    except Py4JJavaError as error:
        # Other errors may be cluster failures and must not be treated as a missing table.
        if "CANNOT_READ_FILE_FOOTER" not in str(error):
            raise
        log.warning("Skipping %s: it is not readable as Parquet.", name)
    return loader(empty_table(spark, SCHEMAS[name]))
