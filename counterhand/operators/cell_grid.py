"""Range search for groups with many cells and queries, at a cost that scales with their sum.

Each cell is a point, and each query's bounds form a box. Quantiles split every axis into buckets
called *slabs*. The slabs that a box fully covers are answered from a coarse grid with one partial
aggregate per combination of slabs. The remainder lies in partially covered slabs, at most two per
axis. A query therefore probes only a few partitions regardless of group size, a cell is indexed
once per axis, and each slab or coarse grid answers its queries by a sorted sweep with prefix sums.

Odd slabs hold exactly one boundary value, so a frequent value is never split, and even slabs lie
between the boundaries. Queries and cells carry their group's ``grid`` ID. Amounts are scaled to
hundredths and stored as doubles, which represent them exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, percentile_approx, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterhand.functions.dominance import search_boxes
from counterhand.functions.vectors import to_matrix
from counterhand.operators.catalog_cells import ATTRIBUTE_BITS, CELL_VALUE_COLUMNS
from counterhand.operators.hot_keys import lookup_join
from counterhand.operators.summaries import Summary
from counterhand.session import run_concurrently
from counterhand.sources.storage import checkpoint

_N_AXES = len(CELL_VALUE_COLUMNS)
_BOUNDARY_BITS = 10
_MIN_QUERIES_PER_TASK = 1_000
_COARSE_PARTITION_EXPR = "struct(grid, -1 AS axis, 0 AS slab) AS part"

# Finds the nearest values above and below a target on one axis.
_MIN_MAX_SUMMARY = Summary(
    lambda cells, _: cells,
    sums=(),
    merge={"least": "min(least)", "most": "max(most)"},
    witnesses={"least": 1, "-most": 1},
)


def box_limits() -> list[Column]:
    """Return a query's inclusive ``low`` and ``high`` limits and any ``target``, per attribute."""
    cases = {
        "low": "WHEN {0}.op = 'equal' THEN {0}.lo * 100"
        " WHEN {0}.op IN ('above', 'range') THEN {0}.lo * 100 + 1 ELSE double('-inf')",
        "high": "WHEN {0}.op = 'equal' THEN {0}.hi * 100"
        " WHEN {0}.op IN ('below', 'range') THEN {0}.hi * 100 - 1 ELSE double('inf')",
        "target": "WHEN {0}.op = 'around' THEN double({0}.lo * 100)",
    }
    return [
        array(
            *(
                expr(f"CASE {case.format(f'bounds.{a}')} END")
                for a in CELL_VALUE_COLUMNS
            )
        ).alias(name)
        for name, case in cases.items()
    ]


def _borders(cells: DataFrame) -> DataFrame:
    """Compute each grid's ``borders`` per axis, sizing a slab to match the coarse grid."""
    n_quantiles = (1 << _BOUNDARY_BITS) - 2
    probabilities = lit(np.arange(1, n_quantiles) / n_quantiles)
    quantiles = (
        percentile_approx(col("point")[axis], probabilities) for axis in range(_N_AXES)
    )
    step = f"ceil({n_quantiles} / pow(count(*), 1 / (bit_count(first(bounded)) + 1))) AS step"
    inner = "filter(line, (value, at) -> (at + 1) % step = 0)"
    borders = (
        f"array_distinct(concat(array(double('-inf')), {inner}, array(double('inf'))))"
    )
    grid_stats = cells.groupBy("grid").agg(
        array(*quantiles).alias("quantiles"), expr(step)
    )
    return checkpoint(
        grid_stats.selectExpr(
            "grid", f"transform(quantiles, line -> {borders}) borders"
        )
    )


def _build_slab_sql(values: str) -> str:
    """Build SQL that finds a value's slab on each axis by binary search over ``borders``."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(_BOUNDARY_BITS)))
    return f"""
        zip_with({values}, borders, (value, line) -> aggregate(
            array({steps}),
            0,
            (below, step) -> IF(get(line, below + step - 1) < value, below + step, below),
            below -> 2 * below + int(line[below] = value)))
    """


def _split_boxes_by_partition(boxes: DataFrame) -> DataFrame:
    """Split boxes along their ``borders`` into disjoint boxes that each lie in one ``part``."""

    def build_edge_sql(axis: int, slab_col: str) -> str:
        # Exclude the edges of earlier axes, which those axes' slabs already cover.
        low, high = (
            f"concat(slice(inner_{side}, 1, {axis}), slice({side}, {axis + 1}, {_N_AXES})) {side}"
            for side in ("low", "high")
        )
        return f"struct(struct(grid, {axis} AS axis, {slab_col}[{axis}] AS slab) AS part, {low}, {high})"

    interior = (
        f"struct({_COARSE_PARTITION_EXPR}, first_whole AS low, last_whole AS high)"
    )
    edges = (
        build_edge_sql(axis, slab_col)
        for axis in range(_N_AXES)
        for slab_col in ("low_slab", "high_slab")
    )
    is_needed = "it.part.slab % 2 = 0 AND array_min(zip_with(it.low, it.high, (a, b) -> a <= b))"
    return boxes.selectExpr(
        "*",
        f"{_build_slab_sql('low')} AS low_slab",
        f"{_build_slab_sql('high')} AS high_slab",
        "transform(low_slab, slab -> double(slab | 1)) AS first_whole",
        "transform(high_slab, slab -> double((slab - 1) | 1)) AS last_whole",
        "zip_with(first_whole, borders, (slab, line) -> line[int(slab / 2)]) AS inner_low",
        "zip_with(last_whole, borders, (slab, line) -> line[int(slab / 2)]) AS inner_high",
    ).selectExpr(
        "criteria_id",
        f"inline(array_distinct(filter(array({interior}, {', '.join(edges)}), it -> {is_needed})))",
    )


def _search_partition(
    summary: Summary, schema: pa.Schema, visitors: pa.Table, cells: pa.Table
) -> pa.Table:
    """Return representative matching cells (witnesses) per query, one of which holds the sums."""
    low, high = (to_matrix(visitors[side], _N_AXES) for side in ("low", "high"))
    tables = [schema.empty_table()]
    for kind in cells["kind"].unique():
        kind_cells = cells.filter(pc.equal(cells["kind"], kind))
        weights = np.column_stack(
            [
                np.ones(len(kind_cells), np.int64),
                *kind_cells.select(summary.sums).columns,
            ]
        )
        top_k_specs = [
            (
                pc.sort_indices(kind_cells[f"witness_{i}"]).to_numpy().astype(np.int64),
                count,
            )
            for i, count in enumerate(summary.witnesses.values())
        ]
        points = to_matrix(kind_cells["point"], _N_AXES)
        totals, witnesses = search_boxes(points, low, high, weights, top_k_specs)

        selected = np.hstack(witnesses or [np.sign(totals[:, :1]) - 1])
        query_idx, witness_idx = np.nonzero(selected >= 0)
        query_idx, cell_idx = np.divmod(
            np.unique(query_idx * len(kind_cells) + selected[query_idx, witness_idx]),
            len(kind_cells),
        )
        sum_columns = totals[query_idx, 1:].T * (np.diff(query_idx, prepend=-1) > 0)
        result_columns = {"criteria_id": visitors["criteria_id"].take(query_idx)}
        result_columns |= {
            name: kind_cells[name].take(cell_idx) for name in summary.columns
        }
        tables.append(
            pa.table(result_columns | dict(zip(summary.sums, sum_columns))).cast(schema)
        )
    return pa.concat_tables(tables)


class CellGrid:
    """A slab index over grouped cells. Each task holds at most about ``task_cells`` cells."""

    def __init__(self, cells: DataFrame, task_cells: int):
        not_null_checks = (
            f"(bounded & {ATTRIBUTE_BITS[attr]} = 0 OR {column} IS NOT NULL)"
            for attr, column in CELL_VALUE_COLUMNS.items()
        )
        point = array(
            *(
                expr(f"coalesce(double({name} * 100), 0)")
                for name in CELL_VALUE_COLUMNS.values()
            )
        )
        points = cells.where(" AND ".join(not_null_checks)).withColumn("point", point)
        self._borders = _borders(points)
        self._task_cells = task_cells
        with_borders = lookup_join(points, self._borders, "grid", "point")
        self._cells = checkpoint(
            with_borders.selectExpr(
                "* EXCEPT (borders)", f"{_build_slab_sql('point')} slabs"
            )
        )

    def search(self, searches: DataFrame, summary: Summary) -> DataFrame:
        """Return a few partial aggregates per ``criteria_id`` that together cover its matches."""
        boxes = searches.select("grid", "criteria_id", *box_limits())
        target_counts = boxes.agg(
            *(F.count(col("target")[axis]) for axis in range(_N_AXES))
        ).first()
        for axis in np.flatnonzero(target_counts).tolist():
            boxes = self._aimed(boxes, axis)
        return self._sweep(boxes, self._cells, summary)

    def _aimed(self, boxes: DataFrame, axis: int) -> DataFrame:
        """Narrow each box with a target on this axis to its nearest value; the lower wins ties."""

        def replace_limit(side: str, value: str) -> Column:
            return expr(
                f"transform({side}, (limit, axis) -> IF(axis = {axis}, {value}, limit))"
            )

        target = f"target[{axis}]"
        with_target = boxes.where(f"{target} IS NOT NULL")
        without_target = boxes.where(f"{target} IS NULL")
        upper, lower = (
            with_target.withColumn(side, replace_limit(side, target))
            for side in ("low", "high")
        )
        values = self._cells.selectExpr(
            "*", f"point[{axis}] AS least", f"point[{axis}] AS most"
        )
        candidates = self._sweep(upper.union(lower), values, _MIN_MAX_SUMMARY).groupBy(
            "criteria_id"
        )
        nearest = f"array_min(transform(found, it -> struct(abs(it - {target}), it AS at))).at"
        narrowed = (
            candidates.agg(expr("flatten(collect_set(array(least, most))) AS found"))
            .join(with_target, "criteria_id")
            .withColumns(
                {side: replace_limit(side, nearest) for side in ("low", "high")}
            )
        )
        return checkpoint(
            without_target.unionByName(narrowed.drop("found")).repartition(
                "criteria_id"
            )
        )

    def _sweep(self, boxes: DataFrame, cells: DataFrame, summary: Summary) -> DataFrame:
        slab_cells = cells.selectExpr("*", "posexplode(slabs) AS (axis, slab)").where(
            "slab % 2 = 0"
        )
        fine = slab_cells.selectExpr(
            "struct(grid, axis, slab) AS part", "point", *summary.columns
        )
        coarse = summary.roll_up(cells, ["grid", "slabs"]).selectExpr(
            _COARSE_PARTITION_EXPR,
            "CAST(slabs AS array<double>) AS point",
            *summary.columns,
        )
        queries, indexed_cells = run_concurrently(
            boxes.sparkSession,
            lambda: checkpoint(
                _split_boxes_by_partition(
                    lookup_join(boxes, self._borders, "grid", "criteria_id")
                )
            ),
            lambda: checkpoint(fine.union(coarse)),
        )
        salted_queries, salted_cells = self.deal(queries, indexed_cells)
        salted_cells = salted_cells.select(
            "*",
            xxhash64(lit(0), *summary.by).alias("kind"),
            *(
                expr(order).alias(f"witness_{n}")
                for n, order in enumerate(summary.witnesses)
            ),
        )
        fields = [
            queries.schema["criteria_id"],
            *indexed_cells.select(*summary.columns).schema,
        ]
        schema = StructType(fields).toNullable()
        task_keys = [
            col(name)
            for name in ("part.grid", "part.axis", "part.slab", "party", "block")
        ]
        cogrouped = salted_queries.groupBy(*task_keys).cogroup(
            salted_cells.groupBy(*task_keys)
        )
        return cogrouped.applyInArrow(
            partial(_search_partition, summary, to_arrow_schema(schema)), schema
        )

    def deal(
        self, queries: DataFrame, indexed_cells: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each part's queries (``party``) and cells (``block``), replicating to all pairs."""
        query_counts, cell_counts = (
            df.groupBy("part").count() for df in (queries, indexed_cells)
        )
        queries_per_task = (
            f"greatest(least(n_cells, {self._task_cells}), {_MIN_QUERIES_PER_TASK})"
        )
        partition_stats = checkpoint(
            query_counts.toDF("part", "n_visits")
            .join(cell_counts.toDF("part", "n_cells"), "part")
            .withColumn("n_parties", expr(f"ceil(n_visits / {queries_per_task})"))
            .withColumn("n_blocks", expr(f"ceil(n_cells / {self._task_cells})"))
        )
        salted_queries = lookup_join(
            queries, partition_stats, "part", "criteria_id", count="n_visits"
        ).selectExpr(
            *queries.columns,
            "pmod(xxhash64(criteria_id), n_parties) AS party",
            "explode(sequence(0, n_blocks - 1)) AS block",
        )
        salted_cells = lookup_join(
            indexed_cells, partition_stats, "part", "point", count="n_cells"
        ).selectExpr(
            *indexed_cells.columns,
            "explode(sequence(0, n_parties - 1)) AS party",
            f"pmod(xxhash64({', '.join(indexed_cells.columns)}), n_blocks) AS block",
        )
        return salted_queries, salted_cells
