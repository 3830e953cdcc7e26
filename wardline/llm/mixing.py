"""Resample sources to match target weights, using only DataFrame functions.

Weights are converted to token targets, entropy balancing derives a sampling rate for each document,
and the rates are rounded to integer copy counts. Rounding uses Pareto sampling (Rosén, 1997) with a
cutoff where each source reaches its target. The resulting plan has one row per source and trait
combination, so the document text is not shuffled as long as the plan can be broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import to_column
from wardline.llm.balancing import compute_balanced_rates
from wardline.llm.frames import (
    WORD_PATTERN,
    with_working_columns,
    number_duplicates,
    restore_columns,
    row_hash,
    estimate_task_count,
)
from wardline.operators.ordered import range_chunks, with_running
from wardline.operators.skew import LookupTable
from wardline.runtime import materialize, create_local_df

MAX_COPIES = 3
# Default length thresholds. Documents at or above each one keep their share of total tokens.
LENGTH_BANDS = (256, 1024, 4096)

_MAX_TRAITS = 12


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.zeroifnull(F.regexp_count(to_column(text), F.lit(WORD_PATTERN))).cast(
        "long"
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning weights from ``cycle`` round-robin.

    Sources are ordered by code point, with null last.
    """
    sources = docs.select(to_column(source_col).alias("source")).distinct()
    chunks = range_chunks(
        sources.withColumn("key", _source_key(F.col("source"))), ["key"]
    )
    ranked = with_running(chunks, [], ["key"], sums={"rank": F.lit(1)})
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


class SourceMixture:
    """Compute how many times to sample each document so that sources match their ``weights``.

    ``weights`` is a mapping of source to weight or a ``(source, weight)`` DataFrame. Null is a
    valid source, and sources without a weight are excluded. The total token budget is ``budget``
    times the input token count. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources.

    ``size`` is a document's token count and defaults to its word count; null counts as 0. Documents
    that reach each ``length_bands`` threshold or match each ``traits`` condition keep their token
    share as far as the targets allow. Lower ``softness`` enforces this more strictly.

    Each source ends up within half a document of its target. The random draw depends only on id,
    size and ``seed``. Ties, such as duplicate rows, are broken by input position.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | DataFrame,
        *,
        id_col: str = "doc_id",
        source_col: str = "source",
        size: Column | None = None,
        budget: float = 1.0,
        max_copies: int = MAX_COPIES,
        length_bands: Sequence[int] = LENGTH_BANDS,
        traits: Sequence[Column] = (),
        softness: float = 0.01,
        seed: int = 0,
    ):
        if len(length_bands) + len(traits) > _MAX_TRAITS:
            raise ValueError(
                f"Each band or trait doubles the cells; use at most {_MAX_TRAITS}"
            )
        if isinstance(weights, Mapping):
            pairs = [(source, float(weight)) for source, weight in weights.items()]
            weights = create_local_df(
                docs.sparkSession, pairs, "source string, weight double"
            )
        rows = with_working_columns(
            docs,
            id=to_column(id_col),
            source=_source_key(to_column(source_col)),
            size=(
                word_count("text") if size is None else F.zeroifnull(size).cast("long")
            ),
            meets=F.array(*traits).cast("array<boolean>"),
        )
        conditions = [F.col("size") >= band for band in length_bands]
        conditions += [F.col("meets")[position] for position in range(len(traits))]
        bits = (
            F.when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(conditions)
        )
        hashed = F.shiftrightunsigned(F.xxhash64("id", "size", F.lit(seed)), 12)
        rows = rows.withColumns(
            {"traits": sum(bits, F.lit(0)), "draw": (hashed + 0.5) / 2**52}
        )

        doc_stats = materialize(rows.select("source", "traits", "size", "draw"))
        n_partitions = estimate_task_count(doc_stats)
        cells = doc_stats.groupBy("source", "traits").agg(F.sum("size").alias("tokens"))
        cells = materialize(cells.coalesce(n_partitions))
        targets = _compute_source_targets(
            cells, weights, budget, max_copies, n_partitions
        )
        cells = materialize(cells.join(targets, "source").coalesce(n_partitions))
        rates = compute_balanced_rates(cells, len(conditions), max_copies, softness)
        rates = materialize(rates.coalesce(n_partitions))
        plan = materialize(
            rates.join(
                _compute_priority_cutoffs(doc_stats, rates, n_partitions),
                "source",
                "left",
            ).coalesce(n_partitions)
        )

        rows = (
            LookupTable(plan, ["source", "traits"])
            .join(rows)
            .withColumn("priority", _rounding_priority())
        )
        at_cutoff = F.col("priority") == F.col("cut")
        tie_rank = F.lit(0)
        if not plan.filter(F.col("rows_at_cut") > 1).isEmpty():
            rows = number_duplicates(rows, at_cutoff, ["source"], [row_hash(docs)])
            tie_rank = F.col("repeat")
        rounds_up = (F.col("priority") < F.col("cut")) | (
            at_cutoff & (tie_rank < F.col("taken_at_cut"))
        )
        self._docs = docs
        self._rows = rows.withColumn(
            "copies", F.floor("rate") + F.when(rounds_up, 1).otherwise(0)
        )

    def decisions(self) -> DataFrame:
        """Return one row per document, adding ``size``, ``source_size``, ``target``, ``rate``,
        ``copies`` and ``taken`` (total tokens across its copies)."""
        extra_cols = {
            name: F.col(name)
            for name in ("size", "source_size", "target", "rate", "copies")
        }
        return restore_columns(
            self._rows, self._docs, **extra_cols, taken=F.col("copies") * F.col("size")
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and the columns unchanged."""
        copy = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return restore_columns(self._rows.withColumn("copy", copy), self._docs)


def _source_key(source: Column) -> Column:
    """Return a non-null string key that preserves the source sort order, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _compute_source_targets(
    cells: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    n_partitions: int,
) -> DataFrame:
    """Return each source's size and token target.

    Uses water-filling: tokens per unit of weight increase until no more sources reach their cap.
    """
    weights = weights.groupBy(_source_key(F.col("source")).alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sizes = cells.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    weight = F.greatest("weight", F.lit(0.0))
    sources = sizes.join(weights, "source", "left").withColumn("weight", weight)
    sources = materialize(sources.coalesce(n_partitions))
    cap = (F.col("source_size") * max_copies).cast("double")
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= cap
        n_capped, total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(F.col("weight") * tokens_per_weight, cap)
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = (budget * total_tokens - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def _rounding_priority() -> Column:
    """Return the odds ratio of the draw to the rate's fractional part; null for integer rates."""
    fraction = F.col("rate") - F.floor("rate")
    draw = F.col("draw")
    return F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)


def _compute_priority_cutoffs(
    doc_stats: DataFrame, rates: DataFrame, n_partitions: int
) -> DataFrame:
    """Return each source's priority cutoff for rounding up enough documents to meet its target."""
    with_rates = LookupTable(
        rates.select("source", "traits", "rate"), ["source", "traits"]
    ).join(doc_stats)
    candidates = with_rates.withColumn("priority", _rounding_priority()).filter(
        "priority > 0 and size > 0"
    )
    priority_totals = candidates.groupBy("source", "priority").agg(
        F.sum("size").alias("tokens"), F.count("*").alias("rows")
    )
    chunks = range_chunks(priority_totals, ["source", "priority"])
    cumulative = with_running(
        chunks, ["source"], ["priority"], sums={"so_far": F.col("tokens")}
    )
    deficit = F.first("target") - F.sum(F.col("tokens") * F.floor("rate"))
    deficits = materialize(
        rates.groupBy("source").agg(deficit.alias("missing")).coalesce(n_partitions)
    )
    remaining_deficit = F.col("missing") - F.col("so_far") + F.col("tokens")
    cutoff = F.struct(
        F.col("priority").alias("cut"),
        F.col("rows").alias("rows_at_cut"),
        F.round(F.col("rows") * remaining_deficit / F.col("tokens")).alias(
            "taken_at_cut"
        ),
    )
    selected = (
        LookupTable(deficits, ["source"]).join(cumulative).filter(remaining_deficit > 0)
    )
    return (
        selected.groupBy("source")
        .agg(F.max(cutoff).alias("last"))
        .select("source", "last.*")
    )
