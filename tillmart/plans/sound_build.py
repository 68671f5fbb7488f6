"""Publish the valid rows of a delivery whose data quality errors cannot be fixed in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillmart.errors import QualityGateError
from tillmart.model.definitions import derive
from tillmart.operators.reshape import union_by_name
from tillmart.plans.build import Build
from tillmart.quality.triage import quarantine_invalid_rows
from tillmart.sources.scratch import checkpoint_frame
from tillmart.sources.store import TableStore
from tillmart.sources.swap import replacing
from tillmart.tables import Tables
from tillmart.warehouse import Warehouse

# Maps each feed to its target tables in the star schema.
_PUBLISHED_IN = {
    "pos_sales": ("fact_sales", "fact_voids"),
    "gl_opex_monthly": ("fact_opex",),
    "budget_wide": ("fact_budget",),
    "branches": ("dim_branch",),
}


class ValidatedBuild:
    """Build from valid rows only, using ``sound``, ``quarantine``, ``warehouse`` and ``output`` under ``work_dir``."""

    def __init__(self, spark: SparkSession, raw: Tables, work_dir: str):
        self.spark = spark
        self.raw = raw
        self.work_dir = work_dir
        self.sound = TableStore(spark, f"{work_dir}/sound")
        self.quarantine = TableStore(spark, f"{work_dir}/quarantine")
        warehouse = Warehouse(
            spark, f"{work_dir}/warehouse", raw.settings, self.sound.root
        )
        self.build = Build(warehouse, f"{work_dir}/output")

    def separate(self) -> None:
        """Split the feeds into valid and quarantined rows, overwriting both outputs. Raw tables are not modified."""
        with replacing(self.spark, self.work_dir) as staging_dir:
            valid_store, quarantine_store = (
                TableStore(self.spark, f"{staging_dir}/{name}")
                for name in ("sound", "quarantine")
            )
            quarantine_store.write(
                "row_accounting",
                quarantine_invalid_rows(
                    derive(self.raw), valid_store, quarantine_store
                ),
            )

    def publish(self, control_totals: DataFrame) -> DataFrame:
        """Build the valid feeds under the strict policy and reconcile them against ``control_totals``.

        ``control_totals`` holds finance's totals for the valid rows, in the ``finance_control_totals`` feed format.
        Returns the rows read, removed, kept and published per feed. The published count is null if the quality gate
        stopped the build, in which case the run log records the reason.
        """
        self.sound.write("finance_control_totals", control_totals)
        feed_counts = self.quarantine.read("row_accounting")
        try:
            self.build.run("strict")
        except QualityGateError:
            return checkpoint_frame(
                feed_counts.withColumn("rows_published", lit(None).cast("long"))
            )
        marts = self.build.marts.tables()
        published_counts = union_by_name(
            union_by_name(marts[name] for name in table_names).agg(
                lit(feed).alias("feed"), count("*").alias("rows_published")
            )
            for feed, table_names in _PUBLISHED_IN.items()
        )
        return checkpoint_frame(feed_counts.join(published_counts, "feed"))
