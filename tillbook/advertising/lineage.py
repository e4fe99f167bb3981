"""Lineage of copied ads, and families of creatives that share a thumbnail or body text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.advertising.creatives import build_creative_scorecards
from tillbook.functions.money import zero_if_null, total, amount_totals
from tillbook.operators.graphs import connected_components, find_roots
from tillbook.operators.skew import skew_aware_join
from tillbook.operators.versions import get_latest_by_id
from tillbook.runtime import materialize, run_concurrently
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import social

# The platform's default thumbnail. Excluded from matching because unrelated creatives share it.
PLACEHOLDER_SUFFIX = "/default.png"


def ad_copy_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each copied ad to its root ad and sum the spend of each lineage.

    An ad with an unknown or self-referencing source is a root. Ads whose ancestry contains a cycle
    have no root.
    """
    sources = Sources.of(spark, source)
    ads = get_latest_by_id(sources["raw_ads"], through="source_ad_id").select(
        "id", "source_ad_id"
    )
    known_ids = (
        sources["raw_ads"].selectExpr("id AS source_ad_id", "id AS parent").distinct()
    )
    parents = skew_aware_join(ads, known_ids, "source_ad_id", "left").select(
        F.col("id").alias("node"), F.nullif("parent", "id").alias("parent")
    )
    lineage = find_roots(parents).toDF("ad_id", "root_ad_id", "depth")

    ad_spend = (
        social.spend(sources["raw_insights"], "ad_id")
        .groupBy("ad_id")
        .agg(*amount_totals("spend"))
    )
    lineage_with_spend = materialize(lineage.join(ad_spend, "ad_id", "left"), "lineage")
    lineage_totals = lineage_with_spend.groupBy("root_ad_id").agg(
        total("spend").alias("lineage_spend")
    )
    return skew_aware_join(
        lineage_with_spend, lineage_totals, "root_ad_id", "left"
    ).select(
        "ad_id",
        "root_ad_id",
        F.col("depth").cast("int"),
        zero_if_null("spend").alias("spend"),
        "lineage_spend",
    )


def creative_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group creatives into families by shared thumbnail or body text, with totals per family.

    Each family is a connected component, identified by its minimum creative ID.
    """
    sources = Sources.of(spark, source)
    scorecards = build_creative_scorecards(sources).select(
        "creative_id", "spend", "revenue"
    )
    scorecards, components = run_concurrently(
        spark,
        lambda: materialize(scorecards, "creatives"),
        lambda: connected_components(_build_creative_edges(sources)),
    )
    members = scorecards.join(
        components.toDF("creative_id", "family_id"), "creative_id", "left"
    )
    members = members.withColumn("family_id", F.coalesce("family_id", "creative_id"))
    members = materialize(members, "families")
    family_totals = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"),
        total("spend").alias("family_spend"),
        total("revenue").alias("family_revenue"),
    )
    member_ids = members.select("creative_id", "family_id")
    return skew_aware_join(member_ids, family_totals, "family_id").select(
        "creative_id", *family_totals.columns
    )


def _build_creative_edges(sources: Sources) -> DataFrame:
    """Link each creative to the minimum ID sharing its thumbnail, and likewise for its body text.

    This connects a group of any size with one edge per member. Strings are hashed with SHA-256
    before the shuffle.
    """
    thumbnail = F.col("thumbnail_url")
    body = F.col("body")
    content_hashes = F.array(
        F.when(
            (thumbnail != "") & ~thumbnail.endswith(PLACEHOLDER_SUFFIX),
            F.sha2(thumbnail, 256),
        ),
        F.when(body != "", F.sha2(body, 256)),
    )
    creatives = get_latest_by_id(sources["raw_creatives"], through="body")
    creative_hashes = creatives.select(
        "id", F.posexplode(content_hashes).alias("kind", "trait")
    )
    creative_hashes = materialize(creative_hashes.dropna(), "traits")
    join_keys = ["kind", "trait"]
    hash_groups = creative_hashes.groupBy(join_keys).agg(
        F.min("id").alias("first"), F.count("*").alias("users")
    )
    shared_hashes = hash_groups.filter(F.col("users") > 1)
    return skew_aware_join(creative_hashes, shared_hashes, join_keys).select(
        "id", "first"
    )
