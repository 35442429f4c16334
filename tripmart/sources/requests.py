"""Requests to run the monthly job."""

from __future__ import annotations

import calendar
import datetime as _dt
import re

from pyspark.sql import DataFrame, functions as F

from tripmart.functions import month_text

# Datasets a request may ask for, exactly as written.
DATASETS = ["all", "trips", "zones", "weather"]

# Four digits, a hyphen and a month 01 to 12, and nothing else (\z: not even
# a trailing line break).
_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def resolve_run_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request to the month it processes and validate it.

    The month is the one typed for a manual run when present and non-empty,
    else the month two before the schedule interval's start. Text is never
    trimmed. Valid months get their first and last calendar day.
    """
    typed = F.col("conf_month")
    scheduled = month_text(F.add_months(F.to_date("interval_start"), -2))
    text = F.when(typed.isNotNull() & (typed != ""), typed).otherwise(scheduled)
    resolved = requests.select("request_id", text.alias("month_text"), "dataset")
    month_ok = F.coalesce(F.col("month_text").rlike(_MONTH_PATTERN), F.lit(False))
    first_day = F.when(
        month_ok,
        F.make_date(F.substring("month_text", 1, 4).cast("int"),
                    F.substring("month_text", 6, 2).cast("int"), F.lit(1)))
    dataset_ok = F.coalesce(F.col("dataset").isin(DATASETS), F.lit(False))
    return (resolved
            .withColumn("month_ok", month_ok)
            .withColumn("dataset_ok", dataset_ok)
            .withColumn("first_day", first_day)
            .select("request_id", "month_text", "month_ok", "dataset_ok",
                    (F.col("month_ok") & F.col("dataset_ok")).alias("accepted"),
                    "first_day", F.last_day("first_day").alias("last_day")))


def check_month(month: str) -> None:
    """Refuse, with a ``ValueError``, a month that a run request could not name either."""
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month or "", re.ASCII):
        raise ValueError(f"a month must be given as yyyy-MM, not {month!r}")
