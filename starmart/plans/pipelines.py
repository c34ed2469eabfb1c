"""The warehouse build: land, resolve repeated ids, fill, model, publish.

Each stage's output is written under the run folder and read back before the
next stage, which cuts the plan lineage (the fill rounds and the star joins
would otherwise be recomputed by every consumer) and lets a rerun replace every
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.filling import fill_missing_values_tables, for_each_table, resolve_repeated_ids
from starmart.plans.warehouse import BuildParams, Star, build_star
from starmart.session import materialize, new_version
from starmart.sources.schemas import SOURCE_TABLES
from starmart.sources.tables import read_tables
from starmart.sources.writers import write_csv_export, write_table


def build_warehouse(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    on_repeated_id: str = "latest",
    params: BuildParams = BuildParams(),
    export_csv: bool = True,
) -> tuple[Star, dict[str, int]]:
    """Build and publish the star; returns it (read back) and table row counts."""
    raw = read_tables(spark, base_dir, SOURCE_TABLES)
    resolved = resolve_repeated_ids(raw, on_repeated_id)
    current = for_each_table(resolved, lambda name: materialize(resolved[name], "current"))
    filled = fill_missing_values_tables(current)
    landed = for_each_table(filled, lambda name: spark.read.parquet(write_table(filled[name], f"{out_dir}/filled/{name}")))

    def publish(name: str, df: DataFrame) -> DataFrame:
        folder = "work" if name in ("current_property", "property_activity") else "tables"
        return spark.read.parquet(write_table(df, f"{out_dir}/{folder}/{name}"))

    star = build_star(landed, params, materialize=publish)
    fact = publish("Fact_Transaction", star.fact)
    star = Star(
        star.dim_date, star.dim_location, star.dim_agent, star.dim_property_details,
        star.dim_listing, fact, star.transactions,
    )
    counts = {}
    for name, df in star.tables().items():
        counts[name] = df.count()
        if export_csv:
            write_csv_export(df, f"{out_dir}/csv/{name}")
    return star, counts


def build_star_warehouse(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    on_repeated_id: str = "latest",
    params: BuildParams = BuildParams(),
) -> DataFrame:
    """Run the full build; one row per written table with its row count."""
    out_dir = out_dir or new_version(spark, "warehouse", base_dir, "csv/Fact_Transaction/_SUCCESS")
    _, counts = build_warehouse(spark, base_dir, out_dir, on_repeated_id, params)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows long")
