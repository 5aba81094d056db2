"""Temperature mixing: flatten the sources' shares of a corpus, and draw a mix with those weights.

A source's weight is its share of the tokens raised to an exponent, and normalised. Exponent 1
keeps the corpus as it is and 0 makes all sources equal. Only DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfpulse.llm.frames import (
    checkpoint_small,
    explode_block_ids,
    unpack_row,
    pack_row,
)
from shelfpulse.operators.ordered import with_running_aggregates, sum_before
from shelfpulse.sizing import broadcast_if_small
from shelfpulse.sources.workspace import checkpoint

_BISECTIONS_PER_PASS = 7
_BISECTION_PASSES = 4
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """How even a mix should be, and what it may cost in repeats.

    ``entropy`` is that of the weights, as a share of the entropy of equal weights. The weights are
    flattened until they reach it, or until a source would be read ``max_epochs`` times. ``budget``
    is the size of the mix, as a multiple of the tokens in the corpus.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "The entropy lies from 0 to 1, and the budget from 0 to max_epochs"
            )


def count_words(text: str = "text") -> Column:
    """The number of words between ASCII white space; 0 for a null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def compute_source_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a ``quota`` of tokens to one row per source with ``tokens``.

    Sources without tokens are left out.
    """
    sources = sources.filter("tokens > 0")
    total, smallest = sources.agg(F.sum("tokens"), F.min("tokens")).first()
    exponent = _bisect_exponent(sources, total, smallest, target) if total else 1.0
    raised = F.pow(col("tokens") / total, exponent)
    weight = raised / sources.agg(F.sum(raised)).first()[0]
    quota = F.round(weight * target.budget * total).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    sources: DataFrame, total: int, smallest: int, target: MixTarget
) -> float:
    """The least exponent that exceeds neither the entropy nor the repeats; 1 if all do.

    Both fall as the exponent rises. One aggregate tries every midpoint that the next few halvings
    could ask for, so the sources stay distributed and few jobs are needed.
    """
    exponent = col("exponent")
    log_raised = exponent * log(col("tokens") / total)
    norm = F.sum(exp(log_raised))
    entropy = log(norm) - F.sum(exp(log_raised) * log_raised) / norm
    epochs = target.budget * F.pow(smallest / total, exponent - 1) / norm
    too_flat = (entropy > target.entropy * log(count("*")) + _TOLERANCE) | (
        epochs > target.max_epochs + _TOLERANCE
    )
    low = 0.0
    high = 1.0
    steps = 2**_BISECTIONS_PER_PASS
    points = sources.select(
        "tokens", explode(sequence(lit(0), lit(steps - 1))).alias("n")
    )
    for _ in range(_BISECTION_PASSES):
        width = (high - low) / steps
        tried = points.withColumn("exponent", low + width * col("n")).groupBy(
            "exponent"
        )
        low = (
            tried.agg(too_flat.alias("flat"))
            .filter("flat")
            .agg(F.max("exponent"))
            .first()[0]
        )
        if low is None:
            return 0.0
        high = low + width
    return high


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 1 << 15,
    seed: int = 0,
) -> DataFrame:
    """The documents of the mix, once for each use, with ``n_tokens``, ``epoch`` and ``position``.

    Each ``source`` is hashed into blocks of about ``block_tokens``. Every epoch goes through the
    blocks in a new seeded order until the source's quota is spent, which it meets to within half a
    document. So no document is used twice before its whole source has been used once. Sorted by
    ``position``, from 0 to 1, every stretch of the mix has the target weights. ``tokens`` gives a
    document's size, by default in words. Texts are shuffled once, by block, so a large source is
    spread like any other.

    A null source is a source of its own. Documents without tokens add nothing and are left out.
    Null ids and repeated rows count as documents like any other, and an empty table gives an empty
    mix.
    """
    sized = docs.select(
        pack_row(),
        to_json(struct("source")).alias("source"),
        (count_words() if tokens is None else tokens).cast("long").alias("n_tokens"),
        xxhash64("doc_id", "text", lit(seed)).alias("draw"),
    ).withColumn("n_tokens", greatest("n_tokens", lit(0)))
    sizes = checkpoint(sized.drop("row"))
    totals = checkpoint_small(
        sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    )
    sources = broadcast_if_small(
        compute_source_weights(totals, target).select("source", "tokens", "quota")
    )

    def in_blocks(rows: DataFrame) -> DataFrame:
        block = pmod("draw", ceil(col("tokens") / block_tokens))
        return rows.join(sources, "source").withColumn("block", block)

    schedule = _build_block_schedule(in_blocks(sizes), seed)
    in_block = (
        Window.partitionBy("source", "block", "epoch")
        .orderBy(xxhash64("draw", "epoch"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = col("spent") + F.sum("n_tokens").over(in_block) - col("n_tokens") / 2
    mix = (
        in_blocks(sized)
        .join(schedule, ["source", "block"])
        .withColumn("position", when(col("n_tokens") > 0, middle / col("quota")))
        .filter("position < 1")
    )
    return unpack_row(mix, "n_tokens", "epoch", "position")


def _build_block_schedule(sizes: DataFrame, seed: int) -> DataFrame:
    """Each use of a block, with the tokens of its source that are ``spent`` before it."""
    uses = checkpoint_small(
        sizes.groupBy("source", "tokens", "quota", "block")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("epochs", greatest(ceil(col("quota") / col("tokens")), lit(1)))
        .withColumn("epoch", explode_block_ids("epochs"))
        .withColumn("turn", xxhash64("source", "epoch", "block", lit(seed)))
    )
    spent = {"spent": sum_before(col("n_tokens"))}
    ordered = with_running_aggregates(
        uses, ["source"], ["epoch", "turn", "block"], spent
    )
    return ordered.filter("spent < quota").select("source", "block", "epoch", "spent")
