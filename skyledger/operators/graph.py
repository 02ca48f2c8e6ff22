"""Connected components of items that share groups, by label propagation on DataFrames.

The graph is given as ``(group, item)`` memberships: two items are linked when they share a
group. No item pairs are ever formed: each round sends every item's label to its groups (the
group keeps the least), then every group's least label back to its items. A pointer-jumping step
(label := label of label) shortens long chains so the rounds grow with the logarithm of the
component diameter rather than the diameter itself. Each round's labels are checkpointed to the
shared checkpoint folder, so lineage stays short and a lost executor recomputes one round only.
Aggregations combine map-side and joins on a dominant item are split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpointed


def connected_components(memberships: DataFrame, group: str, item: str,
                         max_rounds: int = 100) -> DataFrame:
    """``(item, component)`` where ``component`` is the least item of the item's component.

    Items are compared in their natural order (code-point order for strings). Raises if the
    labels have not settled after ``max_rounds`` rounds.
    """
    if dict(memberships.dtypes)[item] == "string":
        return _text_components(memberships, group, item, max_rounds)
    links = checkpointed(memberships.where(F.col(group).isNotNull() & F.col(item).isNotNull())
                         .select(F.col(group).alias("g"), F.col(item).alias("v")).distinct())
    labels = checkpointed(links.select("v").distinct().withColumn("label", F.col("v")))
    for _ in range(max_rounds):
        group_min = links.join(labels, "v").groupBy("g").agg(F.min("label").alias("gl"))
        item_min = links.join(group_min, "g").groupBy("v").agg(F.min("gl").alias("il"))
        hooked = labels.join(item_min, "v", "left").select(
            "v", F.least("label", F.coalesce("il", "label")).alias("label"))
        parent = hooked.select(F.col("v").alias("label"), F.col("label").alias("pl"))
        jumped = checkpointed(hooked.join(parent, "label", "left").select(
            "v", F.least("label", F.coalesce("pl", "label")).alias("label")))
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias(item), F.col("label").alias("component"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _text_components(memberships: DataFrame, group: str, item: str, max_rounds: int) -> DataFrame:
    """As ``connected_components``, for items that are text.

    Every round moves all memberships twice, so items go by short numbers, and a group by the least
    number in it. Groups that share that item are connected anyway."""
    known = memberships.where(F.col(group).isNotNull() & F.col(item).isNotNull()) \
        .select(F.col(group).alias("g"), F.col(item).alias("name"))
    names = checkpointed(known.select("name").distinct().withColumn("v", F.monotonically_increasing_id()))
    links = known.join(names, "name").select("g", "v")
    hubs = links.groupBy("g").agg(F.min("v").alias("hub"))
    found = connected_components(links.join(hubs, "g").select("hub", "v"), "hub", "v", max_rounds)
    named = checkpointed(names.join(found, "v").select("name", F.col("component").alias("c")))
    least = named.groupBy("c").agg(F.min("name").alias("component"))
    return named.join(least, "c").select(F.col("name").alias(item), "component")
