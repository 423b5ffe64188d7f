"""Evaluate measures for every subset of the grouping columns, like a pivot table with all subtotals.

Each fact table is aggregated at its finest grain before being expanded into the coarser grouping
sets. Internally, each grouping column (label) is an array that holds its value when it is part of
the grouping set and is empty when it is rolled up.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.measures.definitions import MEASURES, MONTHLY_COST_USD, MeasureGroup
from govlake.measures.evaluation import (
    MeasureRequest,
    validate_request,
    rollup_aggregates,
)
from govlake.operators.frames import literal_frame
from govlake.storage.scratch import materialize

MAX_LISTED_VALUES = 100_000


class Cell(NamedTuple):
    """A measure and the optional relationships enabled for it."""

    measure: str
    links: Collection[str] = ()


def evaluate_matrix(
    tables: Mapping[str, DataFrame],
    cells: Mapping[str, Cell],
    by: Mapping[str, str],
    *,
    run_date: date | None = None,
    monthly_cost: float = MONTHLY_COST_USD,
) -> DataFrame:
    """Return one row per grouping set and combination of values, including those with no facts.

    ``by`` maps flag names to qualified columns such as ``dim_item.item_type``. Each flag indicates
    whether a row is grouped by that column. A column takes the values of its dimension, plus null
    for unmatched facts. List the highest-cardinality column first: the others are limited to
    ``MAX_LISTED_VALUES`` values. Each entry in ``cells`` becomes an output column, repeated across
    the grouping columns unrelated to its fact table.
    """
    validate_request(
        [cell.measure for cell in cells.values()], list(by.values()), (), run_date
    )
    labels = {f"_by{position}": column for position, column in enumerate(by.values())}
    settings = {"run_date": run_date, "monthly_cost": monthly_cost}
    matrix = _build_label_grid(tables, labels)
    for name, (measure, links) in cells.items():
        request = _SubtotalRequest(
            tables, [measure], labels, {}, links, False, settings
        )
        joined = request.repeat_over(
            matrix, request.labels_reaching(MEASURES[measure]), [measure]
        )
        matrix = joined.withColumnRenamed(measure, f"_{name}")
    return matrix.select(
        *(
            (F.size(label) > 0).alias(flag)
            for label, flag in zip(labels, by, strict=True)
        ),
        *(
            F.get(label, 0).alias(column.partition(".")[2])
            for label, column in labels.items()
        ),
        *(F.col(f"_{name}").alias(name) for name in cells),
    )


class _SubtotalRequest(MeasureRequest):
    def _figures(
        self, group: MeasureGroup, labels: Sequence[str], alone: bool
    ) -> DataFrame:
        df = super()._figures(group, labels, alone=False)
        for label in labels:
            df = df.withColumn(label, _explode_for_subtotals(label))
        return df.groupBy(*labels, *group.per).agg(*rollup_aggregates(group))


def _explode_for_subtotals(label: str) -> Column:
    return F.explode(F.array(F.array(label), F.array()))


def _build_label_grid(
    tables: Mapping[str, DataFrame], labels: Mapping[str, str]
) -> DataFrame:
    def get_label_values(label: str) -> DataFrame:
        table, _, column = labels[label].partition(".")
        values = tables[table].select(F.col(column).alias(label))
        null_row = literal_frame(
            values.sparkSession, [{}], f"{label} {values.dtypes[0][1]}"
        )
        return (
            values.union(null_row)
            .select(_explode_for_subtotals(label).alias(label))
            .distinct()
        )

    first_label, *other_labels = labels
    grid = get_label_values(first_label)
    for label in other_labels:
        values = materialize(get_label_values(label))
        if values.count() > MAX_LISTED_VALUES:
            raise ValueError(
                f"{labels[label]} has too many values for any label but the first"
            )
        with_values = grid.withColumn(label, values.agg(F.collect_list(label)).scalar())
        grid = with_values.withColumn(label, F.explode(label))
    return grid
