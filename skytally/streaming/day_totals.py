"""Quality reports over a growing Silver table that read only the days changed since the last one.

A report needs little of each stored day: counts, and the newest times. These totals are kept in
a table of one row per day, next to a digest of the day's file names and of the rules. Every write gives its
files new names, so a day that any job appended to, replaced or removed is noticed and counted again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import presets
from ..operators import quality as Q
from ..sources import tables as TB

_DAY = presets.SILVER_PARTITION
_FOLDER = re.compile(rf"/{_DAY}=([^/]+)/([^/]+)$")


def day_states(silver: DataFrame, rules: Q.RuleSet) -> dict[dt.date | None, str]:
    """For each stored day, a digest of its file names and the rules. Lists files and reads none."""
    files = defaultdict(list)
    for path in silver.inputFiles():
        day, name = _FOLDER.search(path).groups()
        files[None if day == TB.NULL_PARTITION else dt.date.fromisoformat(day)].append(name)
    return {day: hashlib.sha256(repr((rules, sorted(names))).encode()).hexdigest() for day, names in files.items()}


def quality_report(silver: DataFrame, rules: Q.RuleSet, as_of: str, totals_path: str, *, fmt: str = "parquet") -> DataFrame:
    """The report of `operators.quality.quality_report` over all of a stored Silver table.

    `totals_path` holds the totals of each day and is brought up to date first. A table not written
    yet, a lost totals table and changed rules are fine: what is unknown is counted anew.
    """
    spark = silver.sparkSession
    states = day_states(silver, rules)
    found = TB.stored_at(spark, totals_path)
    old = spark.read.format(fmt).load(found) if found else None
    known = {r[_DAY]: r["state"] for r in old.select(_DAY, "state").collect()} if found else {}
    same = [day for day, state in states.items() if known.get(day) == state]
    if len(same) < max(len(states), len(known)) or not found:
        changed = [day for day in states if day not in set(same)]
        digests = spark.createDataFrame([(day, states[day]) for day in changed], "day date, state string")
        totals = Q.partial_totals(silver.where(TB.on_days(changed)), rules, _DAY)
        totals = totals.join(digests, F.col(_DAY).eqNullSafe(F.col("day"))).drop("day")
        if same:
            totals = totals.unionByName(old.where(TB.on_days(same)))
        TB.table_overwrite(totals.coalesce(1), totals_path, fmt=fmt)
    return Q.report_from_totals(spark.read.format(fmt).load(totals_path), silver, rules, as_of)
