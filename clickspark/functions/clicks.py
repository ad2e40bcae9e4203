"""Predicates and aggregates over the columns of a click log."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from clickspark.schema import LABEL


def is_download() -> Column:
    """Return whether a click led to a download, or null if it is unlabelled."""
    return col(LABEL) == 1


def is_labelled() -> Column:
    """Return whether a click is labelled 0 or 1, and so usable for training or evaluation."""
    return col(LABEL).isin(0, 1)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def class_count_aggs() -> list[Column]:
    """Return aggregates that count ``positives`` (label 1) and ``negatives`` (label 0)."""
    return [
        count_if(is_download()).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    ]


def conversion_aggs() -> list[Column]:
    """Return aggregates for the label count (``click_count``) and mean (``prop_downloaded``)."""
    return [count(LABEL).alias("click_count"), avg(LABEL).alias("prop_downloaded")]


def sum_aggs(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]
