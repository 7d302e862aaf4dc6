"""Publish the bronze and warehouse tables to the catalog for SQL-only clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstrata.bronze.loader import Bronze
from shopstrata.concurrency import concurrently
from shopstrata.operators.frames import union_all
from shopstrata.plans.elt import run_elt
from shopstrata.plans.models import SilverModel
from shopstrata.plans.warehouse import build_models, raise_on_failure
from shopstrata.schema import ALL_TABLES, UPDATED_AT
from shopstrata.sinks.maintenance import compact
from shopstrata.sinks.scratch import materialize, new_scratch_path
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import START_OF_FEBRUARY, Archive, OptionalTimestamp

BRONZE_SCHEMA = "ecommerce_data"
SILVER_SCHEMA = "ecommerce_silver"


def publish(
    spark: SparkSession,
    root: str,
    bronze: str = BRONZE_SCHEMA,
    silver: str = SILVER_SCHEMA,
) -> None:
    """Publish `<root>/bronze` and `<root>/warehouse` to the two schemas. Later commits update them automatically."""
    stores = {
        bronze: Store(spark, f"{root}/bronze"),
        silver: Store(spark, f"{root}/warehouse"),
    }
    if bronze == silver:
        raise ValueError(
            "Bronze and silver share table names, so each needs a schema of its own"
        )
    if not stores[bronze].tables:
        raise FileNotFoundError(f"Nothing has been loaded into {root}/bronze")
    concurrently(spark, lambda schema: stores[schema].publish_as(schema), stores)


def get_published_totals(
    spark: SparkSession, bronze: str = BRONZE_SCHEMA, silver: str = SILVER_SCHEMA
) -> DataFrame:
    """Query each layer's published tables via SQL for row count, distinct key count and latest `updated_at`."""
    statements = [
        f"""SELECT '{layer}' AS layer, '{table.name}' AS table_name, count(*) AS row_count,
            count(DISTINCT {", ".join(table.key)}) AS key_count, max({UPDATED_AT}) AS max_updated_at
        FROM {schema}.{table.name}"""
        for layer, schema in (("bronze", bronze), ("silver", silver))
        for table in ALL_TABLES
    ]
    return union_all(concurrently(spark, spark.sql, statements))


def warehouse_publish(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    first_load: OptionalTimestamp = START_OF_FEBRUARY,
) -> DataFrame:
    """Publish bronze and silver, and return the totals SQL readers see before, during and after the next load."""
    archive = Archive(spark, folder)
    root = root or new_scratch_path(spark, "elt")
    models = [SilverModel(table) for table in ALL_TABLES]
    snapshots = []

    def capture_totals() -> None:
        snapshots.append(
            materialize(
                get_published_totals(spark).selectExpr(
                    f"{len(snapshots) + 1} AS read_no", "*"
                )
            )
        )

    run_elt(spark, archive.at(first_load), root, models)
    publish(spark, root)
    capture_totals()

    bronze = Bronze(Store(spark, f"{root}/bronze"))
    staged = bronze.stage(archive).raise_on_failure()
    capture_totals()

    bronze.commit(staged)
    raise_on_failure(
        build_models(bronze.store, Store(spark, f"{root}/warehouse"), models)
    )
    concurrently(spark, lambda table: compact(bronze.store, table.name), ALL_TABLES)
    capture_totals()
    return union_all(snapshots)
