"""Clean records into the silver layer and build dimensional models for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careerlake.operators import objects, quality, warehouse
from careerlake.schemas import RECORD_FOLDER
from careerlake.sources.inputs import Inputs, read_table, spread
from careerlake.sources.object_store import read_objects
from careerlake.sources.scratch import materialize
from careerlake.sources.store import Store
from careerlake.sources.tables import PARQUET


def silver_players(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Clean the bronze records and write them to `silver/players`."""
    silver = warehouse.to_silver(read_table(spark, inputs, "bronze_players"))
    return Store(spark, store_root).silver().replace(silver)


def json_store_to_silver(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str | None = None,
    files_root: str | None = None,
) -> DataFrame:
    """Load the per-player JSON files into `silver/players`.

    Files that are corrupt, missing identity fields or stored under another player's key are listed
    in `quarantine/record_files` with the rejection reason.
    """
    store = Store(spark, store_root)
    objects_df = read_objects(spark, inputs, RECORD_FOLDER, files_root)
    files = spread(objects.record_files(objects_df))
    decoded = materialize(
        objects.with_rejection_reason(objects.decode_records(files)), "decoded"
    )
    rejected = decoded.filter("reason IS NOT NULL").select("object_key", "reason")
    store.table("quarantine/record_files").replace(rejected)
    accepted = decoded.filter("reason IS NULL").withColumnRenamed(
        "modified_at", "scraped_at"
    )
    return store.silver().replace(warehouse.to_silver(accepted))


def player_marts(
    spark: SparkSession, inputs: Inputs, store_root: str | None = None
) -> DataFrame:
    """Build the `dim_player`, `dim_era` and `fact_career` star schema and return it joined.

    Registers the upstream layers as the temp views `staging_players` and `intermediate_players`.
    The three tables are published as one release of `marts`, only if their keys pass uniqueness
    and referential integrity checks.
    """
    read_table(spark, inputs, "bronze_players").createOrReplaceTempView(
        "staging_players"
    )
    silver = warehouse.to_silver(spark.table("staging_players"))
    silver.createOrReplaceTempView("intermediate_players")

    with Store(spark, store_root).release("marts").create() as release_dir:
        players = PARQUET.write(
            warehouse.dim_player(silver), f"{release_dir}/dim_player"
        )
        eras = PARQUET.write(warehouse.dim_era(silver), f"{release_dir}/dim_era")
        facts = PARQUET.write(
            warehouse.fact_career(silver), f"{release_dir}/fact_career"
        )
        violations = quality.find_key_violations(
            facts, players, "player_id", one_to_one=True
        ).union(quality.find_key_violations(facts, eras, "era", one_to_one=False))
        if examples := violations.take(5):
            raise quality.QualityError(
                f"The marts have repeated or unmatched keys: {examples}"
            )
    return warehouse.star_join(facts, players, eras)


def metric_views(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate the standard measures at every grain and register `metrics_<grain>` temp views."""
    silver = warehouse.to_silver(read_table(spark, inputs, "bronze_players"))
    measures = warehouse.aggregate_by_grain(silver)
    for grain in warehouse.GRAINS:
        measures.filter(col("grain") == grain).createOrReplaceTempView(
            f"metrics_{grain}"
        )
    return measures
