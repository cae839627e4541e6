"""Parse prices, screen sizes, memory sizes and weights from shopper messages and catalog fields."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_extract, replace, rlike, when

from counterhand.functions.arrays import ColumnOrName
from counterhand.functions.text import LETTER_OR_NUMBER, NUMBER, SPACES

AMOUNT = "decimal(12,2)"

# Maps each numeric attribute to its column in the typed catalog. When a request has several
# "around" bounds, they are applied in this order.
ATTRIBUTES = {
    "price": "price_amount",
    "size": "size_in",
    "ram": "ram_gb",
    "weight": "weight_kg",
}

# Java regex lookbehind counts UTF-16 code units, and some letters are surrogate pairs.
_WORD_START = rf"(?<!{LETTER_OR_NUMBER}{{1,2}})"
_WORD_END = rf"(?!{LETTER_OR_NUMBER})"
_NUMBER_PREFIX = rf"(?=[0-9]){_WORD_START}(?<![0-9][.,]){NUMBER}{SPACES}"
_CURRENCY = rf"(?=[r₹]){_WORD_START}(?:rs\.?|₹){SPACES}"
_NOT_MEMORY = rf"(?!{SPACES}(?:ssd|hdd|graphics){_WORD_END})"

# Regex that matches a mention of each attribute.
MENTION_PATTERNS = {
    "price": rf"(?i:{_CURRENCY}{NUMBER}(?:{SPACES}lakhs?)?{_WORD_END})",
    "size": rf"(?i:{_NUMBER_PREFIX}(?:inch|inches){_WORD_END})",
    "ram": rf"(?i:{_NUMBER_PREFIX}(?:gb|gigs?|gigabytes?){_WORD_END}{_NOT_MEMORY})",
    "weight": rf"(?i:{_NUMBER_PREFIX}(?:kgs?|kilos?|kilograms?){_WORD_END})",
}


def _strip_commas(text: ColumnOrName) -> Column:
    return replace(text, lit(","))


def extract_first_number(text: ColumnOrName) -> Column:
    """Extract the first number from a catalog field, or null if it is missing or overflows."""
    return regexp_extract(_strip_commas(text), r"[0-9]+(?:\.[0-9]+)?", 0).try_cast(
        AMOUNT
    )


def mention_amount(mention: ColumnOrName) -> Column:
    """Parse the amount in a mention (1 lakh = 100,000), returning null if parsing fails."""
    digits = _strip_commas(regexp_extract(mention, NUMBER, 0))
    exponent = when(rlike(mention, lit("(?i)lakh")), "e5")
    return concat_ws("", digits, exponent).try_cast(AMOUNT)
