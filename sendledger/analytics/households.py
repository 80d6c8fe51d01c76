"""Group addresses that open mail from shared IPs, such as in a household or an office."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode

from sendledger.functions.emails import normalize_address
from sendledger.functions.values import split_list_items
from sendledger.operators.components import connected_components
from sendledger.operators.joins import join_lookup
from sendledger.operators.ordering import with_unique_ids
from sendledger.sources.scratch import materialize

PROXY_IP_THRESHOLD = 20


def group_by_shared_ips(
    facts: DataFrame, proxy_threshold: int = PROXY_IP_THRESHOLD
) -> DataFrame:
    """Return each address with its group's size and lexicographically smallest address.

    A group is a connected component of addresses linked by shared IPs. An IP used by more than
    ``proxy_threshold`` addresses is treated as a proxy rather than a household and is ignored.
    """
    email = normalize_address().alias("email")
    nodes = materialize(
        with_unique_ids(facts.select(email).distinct(), "node", 0, ["email"])
    )
    node_ips = facts.select(
        email, explode(split_list_items(col("ips"))).alias("ip")
    ).distinct()
    node_ips = materialize(node_ips.join(nodes, "email").drop("email"))
    shared_ips = (
        node_ips.groupBy("ip")
        .agg(F.min("node").alias("hub"), count("*").alias("addresses"))
        .filter(col("addresses").between(2, proxy_threshold))
    )
    # Linking addresses to one hub per IP yields the same components as linking all pairs.
    edges = join_lookup(node_ips, shared_ips, ["ip"], spread_by=["node"]).select(
        col("node").alias("a"), col("hub").alias("b")
    )
    members = nodes.join(connected_components(edges), "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
    groups = members.groupBy("leader").agg(
        F.min("email").alias("group_email"), count("*").alias("group_size")
    )
    members_with_groups = join_lookup(members, groups, ["leader"], spread_by=["node"])
    return members_with_groups.select("email", "group_email", "group_size")
