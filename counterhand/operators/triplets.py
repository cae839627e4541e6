"""Triplets for metric learning: an anchor, a same-intent positive and a different-intent negative.

Examples must have a unique ``example_id``, a non-null ``intent`` and a valid ``vector``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from counterhand.functions import vectors
from counterhand.functions.draws import DEFAULT_SEED, draw, skip_excluded_index
from counterhand.operators.hot_keys import lookup_join
from counterhand.operators.skew import number_rows, salted_join
from counterhand.session import run_concurrently
from counterhand.sources.storage import checkpoint

# The triplet loss margin (target gap between negative and positive distance) and triplets per batch.
MARGIN = 0.4
BATCH_SIZE = 128
ROLES = ("anchor_id", "positive_id", "negative_id")


@dataclass(frozen=True)
class ClassIndex:
    """Examples and intents, numbered for lookup by position.

    ``members`` has each example with its ``ord`` within its intent. ``classes`` has each intent's
    ``size`` and ``ord``, with the ``n_with_pairs`` intents of two or more examples ordered first.
    """

    members: DataFrame
    classes: DataFrame
    n_examples: int
    n_classes: int
    n_with_pairs: int

    @classmethod
    def build(cls, examples: DataFrame, pairs_first: bool = True) -> "ClassIndex":
        """Build the index. If ``pairs_first`` is false, intents are sorted by code point only."""
        class_sizes = examples.groupBy("intent").agg(expr("count(*) AS size"))
        with_sort_key = class_sizes.withColumn(
            "postponed", expr(f"{pairs_first} AND size < 2")
        )
        members, classes, totals = run_concurrently(
            examples.sparkSession,
            lambda: checkpoint(number_rows(examples, "intent", ["example_id"])),
            lambda: checkpoint(
                number_rows(with_sort_key, None, ["postponed", "intent"])
            ),
            class_sizes.selectExpr(
                "coalesce(sum(size), 0)", "count(*)", "count_if(size >= 2)"
            ).first,
        )
        return cls(members, classes, *totals)

    @property
    def has_triplets(self) -> bool:
        """Whether there are at least two intents, one of which has at least two examples."""
        return self.n_classes >= 2 and self.n_with_pairs >= 1

    def classes_as(self, prefix: str) -> DataFrame:
        """Return the classes as ``<prefix>_class``, ``<prefix>_intent`` and ``<prefix>_size``."""
        column_names = (f"{prefix}_{name}" for name in ("class", "intent", "size"))
        return self.classes.select("ord", "intent", "size").toDF(*column_names)


def sample_triplet_members(
    index: ClassIndex, triplet_ids: range, seed: int
) -> DataFrame:
    """Sample triplets, returning three rows per ``triplet_id`` with a ``role`` from 0 to 2.

    Intents are sampled uniformly regardless of size, then examples by their position within the
    intent. An intent with a single example is used only as a negative.
    """
    triplet_ids = triplet_ids if index.has_triplets else range(0)
    anchor_class = draw(index.n_with_pairs, seed, "own intent", "id")
    negative_class = skip_excluded_index(
        draw(index.n_classes - 1, seed, "other intent", "id"), anchor_class
    )
    anchor_ord = draw(col("own_size"), seed, "anchor", "id")
    positions = {
        "anchor": anchor_ord,
        "positive": skip_excluded_index(
            draw(expr("own_size - 1"), seed, "positive", "id"), anchor_ord
        ),
        "negative": draw(col("other_size"), seed, "negative", "id"),
    }
    unpivot_expr = "stack(3, 0, own_intent, anchor, 1, own_intent, positive, 2, other_intent, negative)"
    return (
        index.members.sparkSession.range(triplet_ids.start, triplet_ids.stop)
        .withColumns({"own_class": anchor_class, "other_class": negative_class})
        .join(index.classes_as("own"), "own_class")
        .join(index.classes_as("other"), "other_class")
        .withColumns(positions)
        .selectExpr("id AS triplet_id", f"{unpivot_expr} AS (role, intent, ord)")
        .join(index.members, ["intent", "ord"])
    )


def sample_triplets(
    examples: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``count`` class-balanced triplets of example ids, in batches of ``BATCH_SIZE``."""
    index = ClassIndex.build(examples.select("example_id", "intent"))
    members = sample_triplet_members(index, range(count), seed)
    id_exprs = [
        f"max(IF(role = {role}, example_id, NULL)) AS {name}"
        for role, name in enumerate(ROLES)
    ]
    triplets = members.groupBy("triplet_id").agg(*map(expr, id_exprs))
    return triplets.selectExpr(
        "triplet_id", f"triplet_id DIV {BATCH_SIZE} AS batch", *ROLES
    )


def build_cyclic_triplets(examples: DataFrame) -> DataFrame:
    """Build one triplet per example, with ``pos_dist2`` and ``neg_dist2`` between unit vectors.

    The positive is the next example of the same intent, and the negative is the example at the same
    position in the next intent, both wrapping around. Selection is deterministic, so two embeddings
    of the same examples can be compared.
    """
    index = ClassIndex.build(
        examples.select("example_id", "intent", "vector"), pairs_first=False
    )

    def build_role_lookup(role: str) -> DataFrame:
        return index.members.selectExpr(
            f"struct(intent, ord) AS {role}_seat",
            f"example_id AS {role}_id",
            f"vector AS {role}",
        )

    members = index.members.withColumn("own_intent", col("intent"))
    with_classes = (
        lookup_join(
            members,
            index.classes_as("own"),
            "own_intent",
            "example_id",
            count="own_size",
        )
        .filter("own_size >= 2")
        .withColumn("other_class", expr(f"(own_class + 1) % {max(index.n_classes, 2)}"))
    )
    anchors = lookup_join(
        with_classes, index.classes_as("other"), "other_class", "example_id"
    ).selectExpr(
        "example_id AS anchor_id",
        "vector AS anchor",
        "struct(intent, (ord + 1) % own_size AS ord) AS positive_seat",
        "struct(other_intent AS intent, ord % other_size AS ord) AS negative_seat",
    )
    # Salt the skewed join key: a small intent after a large one supplies negatives for many anchors.
    with_negatives = salted_join(
        anchors, build_role_lookup("negative"), "negative_seat", ["anchor_id"]
    )
    unit_vectors = {
        role: vectors.unit_vector(role) for role in ("anchor", "positive", "negative")
    }
    return (
        with_negatives.join(build_role_lookup("positive"), "positive_seat")
        .withColumns(unit_vectors)
        .select(
            *ROLES,
            vectors.squared_distance("anchor", "positive").alias("pos_dist2"),
            vectors.squared_distance("anchor", "negative").alias("neg_dist2"),
        )
    )


def compute_batch_losses(triplets: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Sum the triplet loss per batch from precomputed distances, batching in ``anchor_id`` order."""
    loss_expr = f"greatest(pos_dist2 - neg_dist2 + {margin}D, 0D) AS loss"
    losses = checkpoint(triplets.selectExpr("anchor_id", loss_expr))
    agg_exprs = [
        "count(*) AS n_triplets",
        "count_if(loss > 0) AS n_active",
        "sum(loss) AS loss",
    ]
    return (
        number_rows(losses, None, ["anchor_id"])
        .groupBy(expr(f"ord DIV {BATCH_SIZE} AS batch"))
        .agg(*map(expr, agg_exprs))
    )
