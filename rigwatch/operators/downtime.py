"""Why machines stand still, from the causes that operators name in their report descriptions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.operators import sqltext as q
from rigwatch.operators.cleaning import CLEAN_REPORTS_CTE

#: Words, without accents, that name a cause.
CAUSES = {
    "weather": ("lluvia", "nieve"),
    "waiting": ("espera",),
    "breakdown": ("falla", "averia"),
    "maintenance": ("mantencion", "neumatico", "taller"),
}

_ACCENTED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])}
_ACCENTED = {c: base for c, base in _ACCENTED.items() if c != base}


def without_accents(text: Column | str) -> Column:
    """Lower-case text without accents, whether they are part of a letter or follow it."""
    plain = F.translate(F.col(text) if isinstance(text, str) else text, "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.lower(F.regexp_replace(plain, r"\p{M}+", ""))


def downtime_causes(reports: DataFrame, causes: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Per machine and cause, the reports whose description names the cause by a whole word, and their days."""
    named = reports.filter(F.col("machine_id").isNotNull()).withColumn("_text", without_accents("description"))

    def when(cause: str, words: tuple[str, ...]) -> Column:
        return F.when(F.col("_text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])"), F.lit(cause))

    found = F.array_compact(F.array(*(when(*cause) for cause in (causes or CAUSES).items())))
    return (
        named.select("machine_id", "work_date", F.explode(found).alias("cause"))
        .groupBy("machine_id", "cause")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("work_date").alias("days"),
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
        )
    )


DOWNTIME_CAUSES_SQL = q.with_ctes(
    {
        **CLEAN_REPORTS_CTE,
        "words": r"""SELECT DISTINCT report_id, machine_id, work_date,
  unnest(regexp_split_to_array(lower(strip_accents(regexp_replace(description, '\pM', '', 'g'))), '[^\pL\pN]+')) AS word
FROM clean_reports WHERE machine_id IS NOT NULL""",
        "named": """SELECT DISTINCT report_id, machine_id, work_date, CASE WHEN word IN ('lluvia', 'nieve') THEN 'weather'
  WHEN word = 'espera' THEN 'waiting' WHEN word IN ('falla', 'averia') THEN 'breakdown'
  WHEN word IN ('mantencion', 'neumatico', 'taller') THEN 'maintenance' END AS cause FROM words""",
    },
    """SELECT machine_id, cause, count(*) AS reports, count(DISTINCT work_date) AS days, min(work_date) AS first_day,
  max(work_date) AS last_day FROM named WHERE cause IS NOT NULL GROUP BY 1, 2""",
)
