"""Evaluate measures with arbitrary grouping columns and filters.

Each fact table is reduced to its figures (the inputs to its measures), joined to its dimensions and
unioned with the others. A single aggregation then computes all measures, which avoids fact-to-fact
joins and double counting. A *label* is the internal alias of a grouping column.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.times import calendar_attributes
from govlake.measures.definitions import MEASURES, MONTHLY_COST_USD, MeasureGroup
from govlake.measures.relationships import RELATIONSHIPS, Relationship, find_join_paths
from govlake.operators.frames import literal_frame, union_by_name
from govlake.operators.joins import join_dimension

# Dimensions whose attributes can be derived from the key, which avoids a join.
_COMPUTED_DIMENSIONS = {
    "dim_date": lambda key: {"date_id": F.col(key), **calendar_attributes(key)},
    "dim_user": lambda key: {"user_key": F.col(key), "user_email": F.col(key)},
}


def evaluate(
    tables: Mapping[str, DataFrame],
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Column | str] | None = None,
    *,
    links: Collection[str] = (),
    with_total: bool = False,
    run_date: date | None = None,
    monthly_cost: float = MONTHLY_COST_USD,
) -> DataFrame:
    """Return one row per group with the ``by`` columns and the ``measures``.

    ``by`` lists qualified columns such as ``dim_item.item_type``, and ``where`` maps tables to
    filter conditions. Both propagate to a fact table only through its relationships, including the
    optional ones named in ``links``. A measure is repeated across unrelated grouping columns and is
    unaffected by unrelated filters. Fact rows with no matching dimension row go into the null
    group. Grouping by a fact column returns only the combinations present in that fact table.

    ``with_total`` adds a leading ``is_total`` column and a grand total row, even for empty input.
    """
    where = where or {}
    validate_request(measures, by, where, run_date)
    labels = {f"_by{position}": column for position, column in enumerate(by)}
    settings = {"run_date": run_date, "monthly_cost": monthly_cost}
    request = MeasureRequest(
        tables, measures, labels, where, links, with_total, settings
    )

    measures_by_grain: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for name in measures:
        measures_by_grain[request.labels_reaching(MEASURES[name])].append(name)
    at_full_grain = measures_by_grain.pop(tuple(labels), [])
    result = request.aggregate(
        at_full_grain, [g for g in measures_by_grain if g or not at_full_grain]
    )
    for grain, names in measures_by_grain.items():
        result = request.repeat_over(result, grain, names)

    return result.selectExpr(
        *(["is_total"] if with_total else []),
        *(
            f"{label} AS {name}"
            for label, name in zip(labels, _output_names(by), strict=True)
        ),
        *measures,
    )


def validate_request(
    measures: Sequence[str],
    by: Sequence[str],
    where: Collection[str],
    run_date: date | None,
) -> None:
    """Raise ``ValueError`` for invalid measures, unknown tables or a missing required run date."""
    if not measures or not set(measures) <= set(MEASURES):
        raise ValueError(f"Choose measures from {list(MEASURES)}, not {list(measures)}")
    known_tables = {
        table for link in RELATIONSHIPS for table in (link.table, link.dimension)
    }
    if unknown_tables := {*map(_table_of, by), *where} - known_tables:
        raise ValueError(f"Unknown tables: {sorted(unknown_tables)}")
    date_dependent = [
        name for name in measures if "{run_date}" in MEASURES[name].measures[name]
    ]
    if date_dependent and run_date is None:
        raise ValueError(f"A run date is needed for {date_dependent}")


def rollup_aggregates(group: MeasureGroup) -> list[Column]:
    """Return the aggregate expressions that roll a group's figures up to a coarser grain."""
    return [
        F.expr(f"{figure.combine}({name}) AS {name}")
        for name, figure in group.figures.items()
    ]


def _table_of(column: str) -> str:
    return column.partition(".")[0]


def _output_names(by: Sequence[str]) -> list[str]:
    """Return unqualified column names, prefixed with the table name where they would collide."""
    unqualified = [column.partition(".")[2] for column in by]
    name_counts = Counter(unqualified)
    return [
        name if name_counts[name] == 1 else column.replace(".", "_")
        for name, column in zip(unqualified, by, strict=True)
    ]


def _add_total_rows(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Duplicate each row with null labels for the grand total, unless ``is_total`` is already set."""
    flags_expr = "array(false, true)"
    if "is_total" in df.columns:
        flags_expr = f"IF(is_total IS NULL, {flags_expr}, array(is_total))"
    other_cols = (name for name in df.columns if name != "is_total")
    exploded = df.selectExpr(*other_cols, f"explode({flags_expr}) AS is_total")
    return exploded.withColumns(
        {name: F.expr(f"IF(is_total, NULL, {name})") for name in labels}
    )


def _join_on_shared_labels(groups: DataFrame | None, values: DataFrame) -> DataFrame:
    """Join on the shared labels with null-safe equality, or cross join if there are none."""
    if groups is None:
        return values
    aliases = {
        name: f"{name}_again" for name in values.columns if name in groups.columns
    }
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return groups.join(values.withColumnsRenamed(aliases), conditions or None).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class MeasureRequest:
    """The tables, grouping columns and filters used to evaluate a set of measures."""

    tables: Mapping[str, DataFrame]
    measures: Sequence[str]
    labels: Mapping[str, str]
    """Maps each internal alias to its qualified grouping column."""
    where: Mapping[str, Column | str]
    links: Collection[str]
    with_total: bool
    settings: Mapping[str, object]

    def labels_reaching(self, group: MeasureGroup) -> tuple[str, ...]:
        reachable = () if group.ignores_grouping else self._paths(group)
        return tuple(
            label for label, name in self.labels.items() if _table_of(name) in reachable
        )

    def aggregate(
        self, measures: Sequence[str], coarser_grains: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Aggregate the full-grain measures, including the groups needed for ``coarser_grains``."""
        labels = list(self.labels)
        groups = [self._groups_around(grain) for grain in coarser_grains]
        if not measures:
            return (
                self._with_total_row(union_by_name(*groups))
                .select(*self._keys(labels))
                .distinct()
            )
        df = union_by_name(self._stacked(labels, measures), *groups)
        return df.groupBy(*self._keys(labels)).agg(*self._values(measures))

    def repeat_over(
        self, groups: DataFrame, labels: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate measures by a subset of the labels and repeat them across ``groups``."""
        df = self._stacked(labels, measures)
        values = F.struct(*self._values(measures)).alias("_values")
        if not labels:
            total_df = df.where("is_total") if self.with_total else df
            result = groups.withColumn("_values", total_df.agg(values).scalar())
        else:
            key = F.struct(*self._keys(labels))
            aggregated = df.groupBy(key.alias("_group")).agg(values)
            default_values = df.limit(0).agg(values).scalar()
            result = groups.join(aggregated, key == F.col("_group"), "left").withColumn(
                "_values", F.coalesce("_values", default_values)
            )
        return result.select(*groups.columns, "_values.*")

    def _values(self, measures: Sequence[str]) -> list[Column]:
        return [
            F.expr(MEASURES[name].measures[name].format(**self.settings)).alias(name)
            for name in measures
        ]

    def _stacked(self, labels: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Union the figures and labels from every fact table that the measures use."""
        groups = list(dict.fromkeys(MEASURES[name] for name in measures))
        figure_dfs = (
            self._figures(group, labels, len(groups) == 1) for group in groups
        )
        return self._with_total_row(union_by_name(*figure_dfs))

    def _with_total_row(self, df: DataFrame) -> DataFrame:
        if not self.with_total:
            return df
        # A placeholder row with null figures guarantees a total without affecting any measure.
        total_row = literal_frame(
            df.sparkSession, [{"is_total": True}], "is_total boolean"
        )
        return union_by_name(df, total_row)

    def _keys(self, labels: Sequence[str]) -> list[str]:
        return ["is_total", *labels] if self.with_total else list(labels)

    def _paths(self, group: MeasureGroup) -> dict[str, tuple[Relationship, ...]]:
        return find_join_paths(group.table, [*self.links, *group.links])

    def _groups_around(self, grain: Sequence[str]) -> DataFrame:
        """Build the groups across which measures at a coarser ``grain`` are repeated.

        Labels related through a table use the combinations present in it; unrelated labels are
        cross joined. Values from the measures' own fact tables are added to keep the null group.
        """
        measures = [
            name
            for name in self.measures
            if self.labels_reaching(MEASURES[name]) == grain
        ]
        tables = dict.fromkeys(map(_table_of, self.labels.values()))
        table_groups = [
            MeasureGroup(table, figures={}, measures={}) for table in tables
        ]
        groups, covered_labels = None, set()
        for table in sorted(
            table_groups, key=lambda group: -len(self.labels_reaching(group))
        ):
            related_labels = self.labels_reaching(table)
            if covered_labels.issuperset(related_labels):
                continue
            values = self._figures(table, related_labels, alone=True)
            if set(related_labels) <= set(grain):
                values = union_by_name(values, self._stacked(related_labels, measures))
            values = values.where("NOT is_total") if self.with_total else values
            groups = _join_on_shared_labels(
                groups, values.select(*related_labels).distinct()
            )
            covered_labels.update(related_labels)
        return groups.withColumn("is_total", F.lit(False))

    def _figures(
        self, group: MeasureGroup, labels: Sequence[str], alone: bool
    ) -> DataFrame:
        """Return the group's figures with the labels added and the filters applied.

        Unless it is the only group (``alone``), it is fully pre-aggregated before the union adds
        the other groups' columns.
        """
        paths = self._paths(group)
        required = {
            *(_table_of(self.labels[label]) for label in labels),
            *self.where,
        } & set(paths)
        joins = [
            link
            for link in RELATIONSHIPS
            if any(link in paths[table] for table in required)
        ]
        direct_joins = [link for link in joins if link.table == group.table]
        agg_exprs = rollup_aggregates(group)

        df = self._labelled(self.tables[group.table], group.table, labels)
        key_cols = [
            *(name for name in labels if name in df.columns),
            *(j.column for j in direct_joins),
        ]
        df = df.selectExpr(
            *key_cols,
            *(f"{column} AS {name}" for name, column in group.per.items()),
            *(f"{figure.value} AS {name}" for name, figure in group.figures.items()),
        )
        if agg_exprs and any(
            link.dimension not in _COMPUTED_DIMENSIONS for link in direct_joins
        ):
            df = df.groupBy(*key_cols, *group.per).agg(*agg_exprs)
        df = self._with_dimensions(df, group.table, joins, labels)

        if self.with_total:
            df = _add_total_rows(df, labels)
        grain = [*self._keys(labels), *group.per]
        if group.per or (agg_exprs and not alone):
            return df.groupBy(*grain).agg(*agg_exprs)
        return df.selectExpr(*grain, *group.figures)

    def _labelled(self, df: DataFrame, table: str, labels: Sequence[str]) -> DataFrame:
        """Apply the table's filter and add aliases for its grouping columns."""
        if table in self.where:
            df = df.where(self.where[table])
        table_labels = [
            label for label in labels if _table_of(self.labels[label]) == table
        ]
        columns = (
            f"`{self.labels[label].partition('.')[2]}` AS {label}"
            for label in table_labels
        )
        return df.selectExpr("*", *columns)

    def _with_dimensions(
        self,
        df: DataFrame,
        table: str,
        joins: Sequence[Relationship],
        labels: Sequence[str],
    ) -> DataFrame:
        """Recursively join the dimensions of ``table``, adding their labels and filters."""
        for link in (link for link in joins if link.table == table):
            if link.dimension in _COMPUTED_DIMENSIONS:
                attributes = _COMPUTED_DIMENSIONS[link.dimension](link.column)
                df = self._labelled(df.withColumns(attributes), link.dimension, labels)
                continue
            dim_df = self._labelled(self.tables[link.dimension], link.dimension, labels)
            dim_df = self._with_dimensions(dim_df, link.dimension, joins, labels)
            columns = [label for label in labels if label in dim_df.columns]
            if not link.key_is_unique:
                # Deduplicate so a fact row counts once per matching group and once in the total.
                dim_df = dim_df.select(link.key, *columns)
                if self.with_total:
                    dim_df = _add_total_rows(dim_df, columns)
                    columns.append("is_total")
                dim_df = dim_df.distinct()
            how = "inner" if self._is_filtered(link.dimension, joins) else "left"
            df = join_dimension(
                df, dim_df, link.column, columns, dimension_key=link.key, how=how
            )
        return df

    def _is_filtered(self, table: str, joins: Sequence[Relationship]) -> bool:
        dimensions = (link.dimension for link in joins if link.table == table)
        return table in self.where or any(
            self._is_filtered(name, joins) for name in dimensions
        )
