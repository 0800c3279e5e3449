"""What the workshop plans with: services that fell due, and machines that use
more fuel than others of their type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import CLEAN_MACHINES_CTE, CLEAN_REFUELS_CTE, CLEAN_REPORTS_CTE
from rigwatch.operators.ordering import numbered

# ---------------------------------------------------------------- services


def service_due(machines: DataFrame, reports: DataFrame, interval: float = 250) -> DataFrame:
    """Per catalog row with a meter reading: the estimated meter, and services due since the reading.

    The estimate adds the hours reported after the reading; hours that no meter
    can run in a day don't count. A service is due at each multiple of ``interval``.
    """
    read = machines.filter(F.col("hour_meter").isNotNull() & F.col("hour_meter_at").isNotNull())
    readings = read.select("machine_id", "hour_meter_at").distinct()
    worked = reports.filter(F.col("hours").between(0, 24)).select("machine_id", "started_at", "hours")
    since = (
        worked.join(readings, "machine_id")
        .filter(F.col("started_at") > F.col("hour_meter_at"))
        .groupBy("machine_id", "hour_meter_at")
        .agg(F.sum("hours").alias("hours_since"))
    )
    step = F.lit(float(interval))

    def multiples(meter: Column) -> Column:
        return F.round((meter - F.pmod(meter, step)) / step)

    df = read.join(since, ["machine_id", "hour_meter_at"], "left").withColumn(
        "hours_since", F.coalesce("hours_since", F.lit(0.0))
    )
    df = df.withColumn("estimated_meter", F.col("hour_meter") + F.col("hours_since"))
    due = multiples(F.col("estimated_meter")) - multiples(F.col("hour_meter"))
    return df.select(
        "src_order",
        "machine_id",
        "machine_name",
        "hour_meter",
        "hours_since",
        "estimated_meter",
        due.cast("long").alias("services_due"),
        (step - F.pmod(F.col("estimated_meter"), step)).alias("hours_to_next"),
    )


SERVICE_DUE_SQL = q.with_ctes(
    {
        **CLEAN_MACHINES_CTE,
        **CLEAN_REPORTS_CTE,
        "metered": """SELECT src_order, machine_id, machine_name, hour_meter, coalesce((SELECT sum(hours)
    FROM clean_reports r WHERE r.machine_id = m.machine_id AND r.started_at > m.hour_meter_at
      AND r.hours BETWEEN 0 AND 24), 0.0) AS hours_since
  FROM clean_machines m WHERE hour_meter IS NOT NULL AND hour_meter_at IS NOT NULL""",
    },
    """SELECT *, hour_meter + hours_since AS estimated_meter,
  CAST(floor((hour_meter + hours_since) / 250) - floor(hour_meter / 250) AS BIGINT) AS services_due,
  (floor((hour_meter + hours_since) / 250) + 1) * 250 - (hour_meter + hours_since) AS hours_to_next
FROM metered""",
)

# ---------------------------------------------------------------- fuel against peers


def fuel_peers(refuels: DataFrame, reports: DataFrame, machines: DataFrame) -> DataFrame:
    """Each machine's litres per reported hour against the median of its type.

    A high ratio hints at a leak, theft or missing reports. Machines without
    litres, hours or a type are left out.
    """
    litres = refuels.groupBy("machine_id").agg(F.sum("litres").alias("litres")).filter("litres > 0")
    hours = reports.groupBy("machine_id").agg(F.sum("hours").alias("hours")).filter("hours > 0")
    kinds = machines.groupBy("machine_id").agg(F.min_by("machine_type", "src_order").alias("machine_type"))
    used = (
        litres.join(hours, "machine_id")
        .join(kinds.filter(F.col("machine_type").isNotNull()), "machine_id")
        .withColumn("litres_per_hour", F.col("litres") / F.col("hours"))
    )
    # The median is read off positions, which no type's machines have to meet in one task for.
    placed = numbered(used, [F.col("litres_per_hour").asc()], "_place", ["machine_type"])
    peers = placed.groupBy("machine_type").agg(F.count("*").alias("peers"))
    middle = F.col("_place").between(F.floor((F.col("peers") + 1) / 2), F.ceil((F.col("peers") + 1) / 2))
    median = placed.join(peers, "machine_type").filter(middle).groupBy("machine_type", "peers")
    median = median.agg(F.avg("litres_per_hour").alias("peer_median"))
    return placed.join(median, "machine_type").select(
        "machine_id",
        "machine_type",
        "litres",
        "hours",
        "litres_per_hour",
        "peers",
        "peer_median",
        (F.col("litres_per_hour") / F.col("peer_median")).alias("ratio"),
    )


FUEL_PEERS_SQL = q.with_ctes(
    {
        **CLEAN_MACHINES_CTE,
        **CLEAN_REPORTS_CTE,
        **CLEAN_REFUELS_CTE,
        "used": """SELECT machine_id, machine_type, litres, hours, litres / hours AS litres_per_hour
FROM (SELECT machine_id, sum(litres) AS litres FROM clean_refuels GROUP BY 1)
JOIN (SELECT machine_id, sum(hours) AS hours FROM clean_reports GROUP BY 1) USING (machine_id)
JOIN (SELECT machine_id, machine_type FROM clean_machines
      QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY src_order) = 1) USING (machine_id)
WHERE litres > 0 AND hours > 0 AND machine_type IS NOT NULL""",
        "medians": "SELECT machine_type, count(*) AS peers, median(litres_per_hour) AS peer_median FROM used GROUP BY 1",
    },
    """SELECT machine_id, machine_type, litres, hours, litres_per_hour, peers, peer_median,
  litres_per_hour / peer_median AS ratio FROM used JOIN medians USING (machine_type)""",
)
