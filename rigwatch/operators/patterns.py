"""Alerts, machine families and sites that occur together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import normalize_site
from rigwatch.operators import sqltext as q
from rigwatch.operators.board import FLEET_BOARD_CTE
from rigwatch.operators.alerts import UNUSUAL_REFUELS_CTE
from rigwatch.operators.control import CONTROL_ALERTS_SQL
from rigwatch.session import landed

_ALERT = "alert:"


def machine_traits(
    board: DataFrame, control_alerts: DataFrame, indicators: DataFrame, links: DataFrame, unusual: DataFrame
) -> DataFrame:
    """One row per roster code and trait: its family, its last site, and each kind of alert it has."""

    def of(df: DataFrame, kind: str, value: Column) -> DataFrame:
        return df.select("code", F.concat(F.lit(kind), value).alias("item"))

    listed = indicators.select("code", F.explode("indicators").alias("kind"))
    fuel = links.join(unusual.select("machine_id").distinct(), "machine_id", "left_semi")
    site = normalize_site("last_site")
    return (
        of(board, "family:", F.col("family"))
        .union(of(board.filter(site != ""), "site:", site))
        .union(of(control_alerts, _ALERT, F.col("kind")))
        .union(of(listed.filter(F.col("kind").isin("site_change", "inactive")), _ALERT, F.col("kind")))
        .union(of(fuel, _ALERT, F.lit("unusual_fuel")))
        .distinct()
    )


def alert_patterns(traits: DataFrame, codes: int, min_machines: int = 5) -> DataFrame:
    """Sets of two or more traits, an alert among them, that at least ``min_machines`` of all ``codes`` codes share.

    ``lift`` is how much more often they occur together than if they were
    independent. A code has one family, one site and a few kinds of alerts, so the
    sets it is part of are few, and one aggregate counts them all. Traits that are too rare
    are left out first, as no set with one can be frequent.
    """
    traits = landed(traits, "traits")
    shares = traits.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_machines)
    own = traits.join(shares, "item").groupBy("code").agg(F.array_sort(F.collect_list(F.struct("item", "n"))).alias("traits"))
    none = F.array().cast("array<array<struct<item:string,n:bigint>>>")
    sets = F.aggregate(
        "traits",
        F.concat(none, F.array(F.slice("traits", 1, 0))),
        lambda found, trait: F.concat(found, F.transform(found, lambda one: F.array_append(one, trait))),
    )
    alerting = F.filter(sets, lambda one: (F.size(one) > 1) & F.exists(one, lambda t: t["item"].startswith(_ALERT)))
    counted = own.select(F.explode(alerting).alias("set")).groupBy("set").agg(F.count(F.lit(1)).alias("machines"))
    chance = F.aggregate("set", F.lit(1.0), lambda product, trait: product * trait["n"] / codes)
    return counted.filter(F.col("machines") >= min_machines).select(
        F.col("set.item").alias("items"), "machines", (F.col("machines") / codes / chance).alias("lift")
    )


ALERT_PATTERNS_SQL = q.with_ctes(
    {
        **FLEET_BOARD_CTE,
        **UNUSUAL_REFUELS_CTE,
        "control_rows": CONTROL_ALERTS_SQL,
        "traits": f"""SELECT code, 'family:' || family AS item FROM fleet_board
UNION SELECT code, 'site:' || {q.norm_site('last_site')} FROM fleet_board WHERE {q.norm_site('last_site')} <> ''
UNION SELECT code, 'alert:' || kind FROM control_rows
UNION SELECT code, 'alert:' || kind FROM (SELECT code, unnest(indicators) AS kind FROM machine_indicators) WHERE kind IN ('site_change', 'inactive')
UNION SELECT code, 'alert:unusual_fuel' FROM roster_links WHERE machine_id IN (SELECT machine_id FROM unusual_refuels)""",
        "own": "SELECT code, list(item ORDER BY item) AS items FROM traits GROUP BY code",
        "sets": """SELECT code, list_where(items, list_transform(range(len(items)), lambda i: (mask >> i) & 1 = 1)) AS items
FROM (SELECT code, items, unnest(range(1, 1 << len(items))) AS mask FROM own)""",
        "counted": """SELECT items, count(*) AS machines FROM sets WHERE len(items) > 1 AND len(list_filter(items, lambda x: starts_with(x, 'alert:'))) > 0
GROUP BY items HAVING count(*) >= 5""",
        "shares": "SELECT item, count(*) / (SELECT count(*) FROM fleet_roster) AS share FROM traits GROUP BY item",
    },
    """SELECT items, machines, machines / (SELECT count(*) FROM fleet_roster) / (SELECT product(share) FROM shares WHERE list_contains(items, item)) AS lift
FROM counted""",
)
