"""Vehicle counts and network membership for individual electricity providers.

The extract is reduced to its distinct provider lists before the lists are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from starloom.functions.rows import total
from starloom.functions.text import parse_name_list
from starloom.modelling.bridge import explode_providers
from starloom.operators.components import label_connected_components
from starloom.operators.joins import lookup_join, union_all
from starloom.registry import BATTERY
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import spool

_MAX_SHORT_LIST_SIZE = 8


def provider_load(extract: DataFrame) -> DataFrame:
    """Count vehicles per provider; allocated_vehicles splits multi-provider vehicles equally."""
    utility_counts = extract.groupBy("electric_utility").agg(
        count("*").alias("vehicles"),
        count_if(col("vehicle_type") == BATTERY).alias("battery"),
    )
    return (
        explode_providers(utility_counts)
        .groupBy("provider")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            total("vehicles", where=col("provider_count") == 1).alias("sole_vehicles"),
            F.sum("battery").alias("bev_vehicles"),
            F.sum(col("vehicles") / col("provider_count")).alias("allocated_vehicles"),
        )
    )


def find_provider_networks(extract: DataFrame) -> DataFrame:
    """Return each provider's network (connected component) and number of direct partners.

    Two providers are connected if any row lists both, and each network is labelled with its
    smallest provider name. One edge from each provider to the first in its list is enough to
    find the components.
    """
    names = array_sort(parse_name_list(col("electric_utility")))
    provider_lists = (
        extract.select("electric_utility")
        .distinct()
        .select(names.alias("names"))
        .distinct()
    )
    memberships = spool(
        provider_lists.withColumn("list", monotonically_increasing_id()).select(
            "list",
            size("names").alias("list_size"),
            get("names", 0).alias("first"),
            explode("names").alias("provider"),
        )
    )
    edges = memberships.select("provider", "first")
    providers = spool(
        label_connected_components(
            _partner_counts(memberships), "provider", edges, "network"
        )
    )
    network_sizes = providers.groupBy("network").agg(count("*").alias("network_size"))
    joined = lookup_join(providers, network_sizes, ["network"])
    return joined.select("provider", "network", "network_size", "partners")


def _partner_counts(memberships: DataFrame) -> DataFrame:
    """Count each provider's distinct partners across all of its lists, excluding itself.

    Long lists are counted by provider group. A short list adds at most ``_MAX_SHORT_LIST_SIZE``
    names per provider, so intermediate row counts stay linear in the size of ``memberships``.
    """
    is_long = col("list_size") > _MAX_SHORT_LIST_SIZE
    longest_first = sort_array(
        collect_list(when(is_long, struct("list_size", "list"))), False
    )
    providers = spool(
        memberships.groupBy("provider").agg(longest_first["list"].alias("long_lists"))
    )
    partial_counts = [
        providers.select(
            "provider", (-(size("long_lists") > 0).cast("long")).alias("gain")
        ),
        _partner_counts_from_long_lists(providers),
        _partner_counts_from_short_lists(
            lookup_join(memberships.where(~is_long), providers, ["provider"])
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy("provider")
        .agg(F.sum("gain").alias("partners"))
    )


def _partner_counts_from_long_lists(providers: DataFrame) -> DataFrame:
    """For each provider and long list, count the members not in that provider's longer lists.

    Within a list, the count depends only on those longer lists, so providers are grouped by them
    and compared group to group. The comparisons are distributed across partitions and aggregated
    locally.
    """
    memberships = providers.select(
        "*", posexplode("long_lists").alias("place", "list")
    ).select("provider", "list", F.slice("long_lists", 1, col("place")).alias("longer"))
    groups = spool(memberships.groupBy("list", "longer").count())
    num_partitions = get_shuffle_partitions(groups.sparkSession)
    repartitioned = groups.drop("count").repartition(num_partitions, "list", "longer")
    incremental_counts = (
        lookup_join(
            repartitioned, groups.withColumnRenamed("longer", "their_longer"), ["list"]
        )
        .where(~arrays_overlap("longer", "their_longer"))
        .groupBy("list", "longer")
        .agg(F.sum("count").alias("gain"))
    )
    return lookup_join(
        memberships, spool(incremental_counts), ["list", "longer"]
    ).select("provider", "gain")


def _partner_counts_from_short_lists(memberships: DataFrame) -> DataFrame:
    """For each provider, count the partners that share a short list with it but no long list."""
    members = collect_list(struct("provider", "long_lists")).alias("members")
    with_members = (
        memberships.groupBy("list").agg(members).select(inline("members"), "members")
    )

    def is_uncounted_partner(other: Column) -> Column:
        shares_long_list = arrays_overlap("long_lists", other["long_lists"])
        return (other["provider"] != col("provider")) & ~shares_long_list

    partner_pairs = with_members.select(
        "provider",
        explode(F.filter("members", is_uncounted_partner)["provider"]).alias("partner"),
    )
    return partner_pairs.groupBy("provider").agg(
        count_distinct("partner").alias("gain")
    )
