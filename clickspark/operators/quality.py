"""Data-quality rules for a labelled click log."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from clickspark.functions.clicks import all_not_null, is_download, is_labelled
from clickspark.functions.times import hour_interval
from clickspark.operators.ordering import add_running_max, top_n_per_group
from clickspark.schema import ID_COLUMNS, LABEL, get_max_value


def count_rule_violations(clicks: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Return the violation count and the first violating ``row_no`` for each rule."""
    return (
        _count_violations(clicks, _row_level_rules())
        .unionByName(_check_duplicate_clicks(clicks))
        .unionByName(_check_late_clicks(clicks, late_after_hours))
    )


def _row_level_rules() -> dict[str, Column]:
    """Return the violation condition of each row-level rule, keyed by rule name."""
    click_time = col("click_time")
    attributed_time = col("attributed_time")
    out_of_range = (
        ~col(id_col).between(0, get_max_value(id_col)) for id_col in ID_COLUMNS
    )
    return {
        "missing_code": ~all_not_null(ID_COLUMNS),
        "code_out_of_range": reduce(operator.or_, out_of_range),
        "missing_click_time": click_time.isNull(),
        "bad_label": col(LABEL).isNull() | ~is_labelled(),
        "download_without_time": is_download() & attributed_time.isNull(),
        "time_without_download": (col(LABEL) == 0) & attributed_time.isNotNull(),
        "download_before_click": attributed_time < click_time,
    }


def _count_violations(clicks: DataFrame, rules: dict[str, Column]) -> DataFrame:
    rule_stats = (
        struct(
            lit(name).alias("rule_name"),
            count_if(is_violation).alias("bad_rows"),
            F.min(when(is_violation, col("row_no"))).alias("first_row_no"),
        )
        for name, is_violation in rules.items()
    )
    return clicks.agg(array(*rule_stats).alias("rules")).select(inline("rules"))


def _check_duplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Count rows that duplicate an earlier row.

    Only the first two occurrences of each click are needed, however many duplicates it has.
    """
    dedup_cols = [name for name in clicks.columns if name != "row_no"]
    first_two_occurrences = top_n_per_group(clicks, dedup_cols, ["row_no"], 2)
    summary = first_two_occurrences.agg(
        count_if(col("ranking") == 1).alias("originals"),
        F.min(when(col("ranking") == 2, col("row_no"))).alias("first_row_no"),
    )
    return summary.select(
        lit("repeated_click").alias("rule_name"),
        (clicks.agg(count("*")).scalar() - col("originals")).alias("bad_rows"),
        "first_row_no",
    )


def _check_late_clicks(clicks: DataFrame, late_after_hours: int) -> DataFrame:
    """Count rows more than ``late_after_hours`` behind the latest click time seen so far."""
    click_times = clicks.filter(all_not_null(["click_time"])).select(
        "row_no", "click_time"
    )
    running_max_df = add_running_max(
        click_times, [], ["row_no"], latest=col("click_time")
    )
    is_late = col("latest") - col("click_time") > hour_interval(late_after_hours)
    return _count_violations(running_max_df, {"late_click": is_late})
