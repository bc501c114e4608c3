"""Group customers into connected components based on shared payment devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from tillsight.functions.flags import is_fraud
from tillsight.operators.components import connected_components
from tillsight.operators.salting import with_group_totals
from tillsight.sources.scratch import materialize


def shared_device_groups(payments: DataFrame) -> DataFrame:
    """Return each customer's group, keyed by its minimum customer ID, with size and fraud count.

    Each user of a device is linked only to that device's minimum customer ID. The edge count is
    therefore linear in the number of users, so heavily shared devices need not be excluded.
    """
    device_usage = materialize(
        payments.groupBy("customer_id", "device_id").agg(
            count_if(is_fraud()).alias("frauds")
        ),
        "device-usage",
    )
    edges = with_group_totals(
        device_usage, "device_id", "customer_id", {"first_user": (F.min, "customer_id")}
    )
    components = connected_components(edges.select("customer_id", "first_user"))

    # Assign each device to its minimum customer ID so it is counted exactly once in its group.
    devices = device_usage.groupBy("device_id").agg(
        F.min("customer_id").alias("customer_id"), lit(1).alias("devices")
    )
    members = materialize(
        device_usage.unionByName(devices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(count("devices").alias("devices"), F.sum("frauds").alias("frauds"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr(
            "customer_id",
            "coalesce(root, customer_id) AS group_id",
            "devices",
            "frauds",
        ),
        "group-members",
    )
    aggregations = {
        "group_customers": (F.sum, lit(1)),
        "group_devices": (F.sum, "devices"),
        "group_fraud_payments": (F.sum, "frauds"),
    }
    return with_group_totals(members, "group_id", "customer_id", aggregations).select(
        "customer_id", "group_id", *aggregations
    )
