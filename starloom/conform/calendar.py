"""The warehouse's supported date range and its date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import (
    date_key,
    day_name,
    is_weekend,
    iso_weekday,
    month_start,
    year_month,
)
from starloom.functions.logic import yes_no_flag
from starloom.operators.columns import alias_columns

DATE_TABLE = "dim_date"


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first_day`` to ``last_day``."""

    first_day: date
    last_day: date

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def holds(self, date_col: str) -> Column:
        """Return whether the date is within the calendar range, or null for a null date."""
        return F.expr(
            f"{date_col} BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with one row per day."""
        date_col = "calendar_date"
        spine = spark.range(self.day_count).select(
            F.date_add(F.lit(self.first_day), F.expr("int(id)")).alias(date_col)
        )
        return spine.select(
            *alias_columns(
                date_key=date_key(date_col),
                calendar_date=date_col,
                day_of_week_num=iso_weekday(date_col),
                day_name=day_name(date_col),
                day_of_month=F.dayofmonth(date_col),
                iso_week_num=F.weekofyear(date_col),
                month_num=F.month(date_col),
                month_name=F.date_format(date_col, "MMMM"),
                quarter_num=F.quarter(date_col),
                year_num=F.year(date_col),
                year_month=year_month(date_col),
                month_start_date=month_start(date_col),
                is_weekend=yes_no_flag(is_weekend(date_col)),
            )
        )


STANDARD_CALENDAR = Calendar(date(2016, 1, 1), date(2019, 12, 31))
