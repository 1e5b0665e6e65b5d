"""Cross-device identities: devices joined through shared logged-in users.

Connected components of the bipartite device-user graph. Users sort before
devices, so a component is named by its smallest user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.components import connected_components
from clickpath.runtime import materialize

USER, DEVICE = 0, 1


def device_user_edges(flat: DataFrame) -> DataFrame:
    """Distinct (device, user) pairs seen on one event."""
    rows = flat.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
    return rows.select(F.col("user_pseudo_id").alias("device"), F.col("user_id").alias("user")).distinct()


def component_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(device → label, user → label), label = smallest user id of the component."""

    def node(kind: int, column: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))

    links = edges.select(node(USER, "user").alias("a"), node(DEVICE, "device").alias("b"))
    labels = materialize(
        connected_components(links, "a", "b").select("node.kind", "node.id", F.col("component.id").alias("label"))
    )
    devices, users = (labels.where(F.col("kind") == kind) for kind in (DEVICE, USER))
    return devices.select(F.col("id").alias("device"), "label"), users.select(F.col("id").alias("user"), "label")


def device_user_components(flat: DataFrame) -> DataFrame:
    """One row per device with a user: identity_id, devices and users of its component."""
    devices, users = component_labels(device_user_edges(flat))
    device_counts = devices.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    user_counts = users.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    return (
        devices.join(device_counts, "label")
        .join(user_counts, "label")
        .select(
            F.col("device").alias("user_pseudo_id"),
            F.col("label").alias("identity_id"),
            "devices",
            "users",
        )
    )
