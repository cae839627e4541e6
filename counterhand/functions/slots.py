"""Expressions for slots: a shopper's criteria as an array of ``(label, value)`` in input order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    isnotnull,
    lower,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from counterhand.functions.arrays import ColumnOrName, as_column, let_sql
from counterhand.functions.text import has_text, phrase, trim_whitespace

SLOTS = "array<struct<label: string, value: string>>"

# Titles list memory first, as in "(8 GB/512 GB SSD/4 GB Graphics)", so the slash after a size
# distinguishes memory from storage and graphics.
MEMORY_LABEL, MEMORY_MARK = "ram", "/"


def slot(label: Column, value: Column) -> Column:
    """Build one entry of a slot array."""
    return struct(label.alias("label"), value.alias("value"))


def filter_valid_slots(slots: ColumnOrName) -> Column:
    """Keep entries that have both a label and a value, treating a null array as empty."""
    valid_slots = F.filter(
        slots, lambda entry: isnotnull(entry.label) & has_text(entry.value)
    )
    return coalesce(valid_slots, array())


def has_label(slots: ColumnOrName, label: Column | str) -> Column:
    """Check whether any entry has the given label."""
    return array_contains(as_column(slots).label, label)


def get_slot_values(slots: ColumnOrName, label: Column | str) -> Column:
    """Return the values for a label, in order."""
    return F.filter(slots, lambda entry: entry.label == label).value


def get_first_slot_value(slots: ColumnOrName, label: str) -> Column:
    """Return the first value for a label, or null if there is none."""
    return get(get_slot_values(slots, label), 0)


def drop_labels(slots: ColumnOrName, *labels: str) -> Column:
    """Drop entries that have any of the given labels."""
    return F.filter(slots, lambda entry: ~entry.label.isin(*labels))


def select_one_per_label(slots: str, position: int = 0) -> Column:
    """Select each label's entry at ``position``, falling back to its first if out of range."""
    label_entries = "filter(entries, entry -> entry.label = name)"
    selected_entry = (
        f"coalesce(get({label_entries}, {position}), get({label_entries}, 0))"
    )
    selected_slots = (
        f"transform(array_distinct(entries.label), name -> {selected_entry})"
    )
    return expr(let_sql("entries", slots, selected_slots))


def as_map(slots: ColumnOrName) -> Column:
    """Convert slots to a map from each label to its values."""
    labels = array_distinct(as_column(slots).label)
    return map_from_arrays(
        labels, transform(labels, lambda label: get_slot_values(slots, label))
    )


def merge_slots(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Merge two slot arrays; a label in ``new`` replaces all of its values in ``old``."""
    return concat(F.filter(old, lambda entry: ~has_label(new, entry.label)), new)


def plain(value: ColumnOrName) -> Column:
    """Trim and lowercase a slot value or intent for comparison and display."""
    return lower(trim_whitespace(value))


def format_slots(slots: ColumnOrName) -> Column:
    """Format slots as semicolon-separated ``label=value`` pairs, sorted by label, then position."""

    def to_sortable_struct(entry: Column, position: Column) -> Column:
        formatted = concat_ws("=", entry.label, plain(entry.value))
        return struct(entry.label, position, formatted.alias("written"))

    return array_join(sort_array(transform(slots, to_sortable_struct))["written"], ";")


def search_term(entry: Column) -> Column:
    """Return the phrase that a title must contain to match a slot."""
    return concat_ws(
        " ", phrase(entry.value), when(entry.label == MEMORY_LABEL, MEMORY_MARK)
    )


def search_terms(slots: str, position: int = 0) -> Column:
    """Return one search term per label, using its value at ``position``."""
    return transform(select_one_per_label(slots, position), search_term)
