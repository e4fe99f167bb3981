"""Bill of materials (BOM) explosion for arbitrarily nested kits and gift boxes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import integer_total, integer_totals
from tillbook.operators.skew import broadcast_if_small
from tillbook.runtime import materialize, run_concurrently
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import sales, storefront


def kit_component_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly direct and kit demand per component SKU across both platforms."""
    sources = Sources.of(spark, source)
    lines_df = (
        sales.sold_lines(sources).dropna().withColumn("month", month_of("order_date"))
    )
    sales_df = lines_df.groupBy("month", "sku").agg(*integer_totals("quantity"))
    sales_df, bom_df = run_concurrently(
        spark,
        lambda: materialize(sales_df, "sold"),
        lambda: explode_kits(sources["sku_costs"]),
    )

    exploded_df = sales_df.join(
        broadcast_if_small(bom_df), F.col("sku") == F.col("kit"), "left"
    )
    is_kit = F.col("kit").isNotNull()
    component_sku = F.when(is_kit, F.col("part")).otherwise(F.col("sku"))
    demand_df = (
        exploded_df.groupBy("month", component_sku.alias("sku"))
        .agg(
            integer_total(F.when(~is_kit, F.col("quantity"))).alias("direct_units"),
            integer_total(F.col("quantity") * F.col("units")).alias("kit_units"),
        )
        .dropna(subset="sku")
    )
    total_demand_df = demand_df.withColumn(
        "quantity", F.col("direct_units") + F.col("kit_units")
    )
    costed_df = storefront.with_costs(total_demand_df, sources["sku_costs"])
    return costed_df.select(*demand_df.columns, F.col("line_cogs").alias("cost"))


def explode_kits(sku_costs_df: DataFrame) -> DataFrame:
    """Flatten nested kits into the `units` of each leaf `part` per `kit`.

    A SKU that contains itself, directly or indirectly, is not treated as a kit. Components missing
    a SKU or quantity get a null part, so a kit with no valid components is still identified as a kit.
    Each iteration self-joins to expand nested kits, doubling the resolved depth.
    """
    components_df = sku_costs_df.select(
        F.col("sku").alias("kit"), F.inline("components")
    ).select(
        "kit",
        F.when(F.col("quantity").isNotNull(), F.col("sku")).alias("part"),
        F.col("quantity").cast("bigint").alias("units"),
    )
    bom_df = materialize(
        components_df.join(_find_cyclic_kits(components_df), "kit", "anti"), "kits"
    )
    while not _filter_nested_entries(bom_df).isEmpty():
        inner_df = bom_df.toDF("inner_kit", "inner_part", "inner_units")
        expanded_df = bom_df.join(inner_df, F.col("part") == F.col("inner_kit"), "left")
        part = F.when(F.isnull("inner_kit"), F.col("part")).otherwise(
            F.col("inner_part")
        )
        units = F.sum(F.col("units") * F.coalesce("inner_units", F.lit(1)))
        bom_df = expanded_df.groupBy("kit", part.alias("part")).agg(
            units.alias("units")
        )
        bom_df = materialize(bom_df, "kits")
    return bom_df


def _filter_nested_entries(components_df: DataFrame) -> DataFrame:
    """Return the rows whose part is itself a kit."""
    return components_df.join(
        components_df.select(F.col("kit").alias("part")), "part", "semi"
    )


def _find_cyclic_kits(components_df: DataFrame) -> DataFrame:
    """Return the kits that are part of a cycle, using the transitive closure of the kit graph."""
    closure_df = _filter_nested_entries(components_df).select("kit", "part").distinct()
    previous_count = 0
    while (count := closure_df.count()) > previous_count:
        indirect_df = (
            closure_df.toDF("kit", "via")
            .join(closure_df.toDF("via", "part"), "via")
            .drop("via")
        )
        closure_df = materialize(closure_df.union(indirect_df).distinct(), "kits")
        previous_count = count
    return closure_df.filter(F.col("kit") == F.col("part")).select("kit")
