"""Mine hard negatives for contrastive training: rows of another label that score nearly as well.

Scores are inner products of quantised vectors, so they are exact and the same on every machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct

from counterhand.llm.angular_index import AngularIndexSettings, AngularIndex
from counterhand.sources.storage import checkpoint

# No product of two vectors below this squared norm leaves 64 bits.
_MAX_SQUARED_NORM = 1 << 62
_INT64_MAX = (1 << 63) - 1


@dataclass(frozen=True)
class MiningSettings:
    """A negative scores from ``min_share`` to ``max_share`` per cent of its positive, inclusive.

    Each component x of a vector becomes the floor of ``scale`` times x.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_share: int = 80
    max_share: int = 100
    scale: int = 256
    angles: AngularIndexSettings = AngularIndexSettings()

    def __post_init__(self):
        if not 0 <= self.min_share <= self.max_share <= 100:
            raise ValueError("the shares must be in order, and from 0 to 100")


def index_embeddings(
    embeddings: DataFrame, is_anchor: Column, mining: MiningSettings = MiningSettings()
) -> AngularIndex:
    """Quantise and index rows of ``vec_id``, ``label`` and ``embedding``, marking the anchors.

    A row takes no part if its id, label or vector is null, if a component is null or not finite, or
    if its quantised norm reaches 2 ** 31, as its scores might not fit 64 bits. Vectors of any
    length are used whole: missing components are 0, so an empty one scores 0 with everything. Of
    rows with the same id, the smallest by label and vector counts, once. Other columns are ignored.
    """
    scaled = f"transform(embedding, x -> {mining.scale} * double(x))"
    # This is not true for a null, and NaN and infinity lie above every limit.
    is_finite = (
        f"aggregate({scaled}, 0D, (total, x) -> total + x * x) < {_MAX_SQUARED_NORM}"
    )
    row = struct(
        "label", expr(f"transform({scaled}, x -> floor(x)) AS vector"), "is_anchor"
    )
    marked = embeddings.select(
        "vec_id", "label", "embedding", is_anchor.alias("is_anchor")
    )
    usable = marked.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
    rows = usable.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min(row).alias("row")
    )
    return AngularIndex(rows.select("id", "row.*"), mining.angles)


def _select_top_k(found: DataFrame, count: int) -> DataFrame:
    """Each window's first rows over all blocks. Tasks cut their own lists before the shuffle."""
    order = Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "id")
    return found.withColumn("rank", row_number().over(order)).filter(f"rank <= {count}")


def _find_positives(index: AngularIndex, anchors: DataFrame, count: int) -> DataFrame:
    """Each anchor's ``positives``. Its own block sets the score that others must reach."""

    def from_score(low: str) -> Column:
        return expr(
            f"array(struct(coalesce({low}, -{_INT64_MAX}L) AS low, {_INT64_MAX}L AS high))"
        )

    nearby = index.search_nearby(
        anchors.withColumn("windows", from_score("NULL")), count, True
    )
    to_reach = (
        _select_top_k(nearby, count)
        .filter(f"rank = {count}")
        .selectExpr("anchor_id id", "score")
    )
    asks = anchors.join(to_reach, "id", "left").withColumn(
        "windows", from_score("score")
    )
    found = _select_top_k(
        index.search(asks.drop("score"), count, same_label=True), count
    )
    listed = expr("sort_array(collect_list(struct(id, score))) AS positives")
    return found.groupBy("anchor_id").agg(listed).withColumnRenamed("anchor_id", "id")


def mine_negatives(
    index: AngularIndex, mining: MiningSettings = MiningSettings()
) -> DataFrame:
    """For each anchor of ``index_embeddings`` and each of its positives, the hardest negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Positives are the best other rows with the anchor's label, and negatives the
    best with another label within the positive's window. The smaller id wins every tie. A pair
    whose window holds nothing, as with a positive that scores below 0, gives no row, and so no rows
    give no rows.
    """
    anchors = index.rows.filter("is_anchor")
    score = "CAST(positive.score AS decimal(19))"
    windows = f"""
        filter(transform(positives, positive -> struct(
            bigint(ceil({score} * {mining.min_share} / 100)) AS low,
            bigint(floor({score} * {mining.max_share} / 100)) AS high,
            positive.id AS positive_id,
            positive.score AS positive_score)), it -> it.low <= it.high) AS windows
    """
    wanted = _find_positives(index, anchors, mining.n_positives).selectExpr(
        "id", windows
    )
    wanted = checkpoint(wanted.filter("size(windows) > 0"))
    found = index.search(
        anchors.join(wanted, "id"), mining.n_negatives, same_label=False
    )
    pairs = wanted.selectExpr(
        "id AS anchor_id", "posexplode(windows) AS (window, pair)"
    )
    negatives = _select_top_k(found, mining.n_negatives).join(
        pairs, ["anchor_id", "window"]
    )
    return negatives.selectExpr(
        "anchor_id",
        "pair.positive_id",
        "rank",
        "id AS negative_id",
        "pair.positive_score",
        "score AS negative_score",
    )
