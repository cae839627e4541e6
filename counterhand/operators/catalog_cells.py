"""Pre-aggregate the catalog to avoid joining each search to all of its matching listings.

A *cell* is a partial aggregate of the listings that match one keyword set and share the same values
for the attributes a search filters on. A search's result merges the cells that satisfy its bounds.
"""

from pyspark.sql import DataFrame

from counterhand.functions import bounds
from counterhand.functions.quantities import ATTRIBUTES
from counterhand.operators.summaries import Summary

# Searches with the same values for these keys share cells. ``bounded`` is a bitmask of the
# attributes they filter on.
GROUP_KEYS = ("keywords_id", "bounded")
ATTRIBUTE_BITS = {attr: 1 << position for position, attr in enumerate(ATTRIBUTES)}

# Maps each attribute to its cell value column, which is null unless the attribute is bounded.
CELL_VALUE_COLUMNS = {attr: f"cell_{attr}" for attr in ATTRIBUTES}


def build_cells(matches: DataFrame, summary: Summary) -> DataFrame:
    """Aggregate keyword matches into cells. Each match needs its keyword set's ``bounded_sets``."""
    cell_keys = [*GROUP_KEYS, *CELL_VALUE_COLUMNS.values()]
    value_exprs = [
        f"IF(bounded & {ATTRIBUTE_BITS[attr]} = 0, NULL, {ATTRIBUTES[attr]}) AS {name}"
        for attr, name in CELL_VALUE_COLUMNS.items()
    ]
    listings = matches.selectExpr("*", "explode_outer(bounded_sets) AS bounded")
    return summary.roll_up(
        summary.start(listings.selectExpr("*", *value_exprs), cell_keys), cell_keys
    )


def join_cells_within_bounds(searches: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each search to every cell that satisfies its bounds."""
    return searches.join(cells, list(GROUP_KEYS)).filter(
        bounds.satisfies_all_bounds(CELL_VALUE_COLUMNS)
    )
