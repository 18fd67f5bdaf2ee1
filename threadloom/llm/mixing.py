"""Mix sources to target weights by allocating equal-sized blocks with the Sainte-Laguë method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.llm.columns import trunc_div, text_or_empty, word_count
from threadloom.operators.numbering import number_rows, number_rows_per_group
from threadloom.operators.skew import LookupTable
from threadloom.runtime import checkpoint, checkpoint_with_metrics

# The block size is reduced for small corpora so that an average source still gets this many blocks.
_MIN_BLOCKS_PER_SOURCE = 1000

# The shard size is increased for very large corpora to limit the sample range table to about this many rows.
_MAX_SHARDS = 100_000

_SHARD_KEYS = ["source", "part"]


@dataclass(frozen=True)
class MixSettings:
    budget: float = 1.0
    """Output size as a multiple of the corpus size."""
    max_copies: int = 2
    """Maximum number of times a document can appear in the output."""
    block_size: int = 2048
    shard_docs: int = 2048
    """Documents per shard, the unit within which sizes are sorted. A large source is split into many shards."""
    seed: int = 0


def round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "rank",
        start=0,
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Return ``(doc, size, source_size, target, copies)`` for every row, where ``doc`` is the input row as a struct.

    ``size`` is the document size and defaults to the word count. The budget is split across sources according to their
    ``(source, weight)`` rows. Each target is capped at ``max_copies`` times the source size, and any excess is
    redistributed to the other sources.

    The budget is divided into equal blocks, which are allocated to sources by highest quotient and then to their
    shards. Each shard fills its quota by reading its documents in seeded order from a seeded start block, wrapping
    around as often as needed. A whole document is selected each time the sampled range covers its midpoint. A shard is
    therefore within half a document of its quota, and repeats no document until all of them have been selected.

    Only sizes are shuffled. Each shard's sample is described by a number of full epochs plus one key range, so
    documents can be checked against it without leaving their partitions.

    Null is treated as a separate source. Sources without a weight and documents of zero or null size are not sampled.
    Rows with duplicate or null ids are counted individually. The result is independent of the input partitioning.
    """
    size = F.coalesce(
        word_count(text_or_empty()) if size is None else size, F.lit(0)
    ).cast("bigint")
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.struct("source").alias("source"),
        size.alias("size"),
    )
    rows = rows.withColumn(
        "lot",
        F.struct(
            F.xxhash64(F.lit(settings.seed), "doc.doc_id", "size").alias("draw"), "size"
        ),
    )
    # Rows with the same id and size share a sample key ("lot") and form a single entry in the sampling order.
    sample_keys, key_count = checkpoint_with_metrics(
        rows.groupBy("source", "lot").agg(F.count("*").alias("rows")), F.count("*")
    )
    keys_per_shard = max(settings.shard_docs, key_count // _MAX_SHARDS)
    shard_counts = LookupTable.of(
        sample_keys.groupBy("source").agg(
            F.ceil(F.count("*") / keys_per_shard).alias("shards")
        )
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        return shard_counts.join_to(df, "source", ["lot"]).withColumn(
            "part", F.pmod("lot.draw", "shards")
        )

    sample_keys = assign_shards(sample_keys).withColumn(
        "length", F.col("rows") * F.col("lot.size")
    )
    shards = checkpoint(
        sample_keys.groupBy(*_SHARD_KEYS).agg(F.sum("length").alias("shard_size"))
    )
    quotas, block_size = _apportion(shards, weights, settings)
    sample_ranges = LookupTable.of(
        _compute_sample_ranges(
            sample_keys.join(LookupTable.of(quotas).join_side(), _SHARD_KEYS),
            block_size,
            settings,
        )
    )
    return _with_copies(assign_shards(rows), sample_ranges).select(
        "doc", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated the number of times given by :func:`plan_mix`."""
    plan = plan_mix(docs, weights, settings, size)
    return plan.select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("doc.*")


def sainte_lague(parties: DataFrame, key: str, votes_col: str, seats: int) -> DataFrame:
    """Add ``seats``, allocating each to the highest ``votes / (2 * allocated + 1)`` with ties to the smaller key.

    A party's seat count is tightly bounded around its proportional share. Only the seats between those bounds, about
    two per party, need to be ranked by quotient, regardless of the total number of seats.
    """
    total_votes, n_parties = parties.agg(F.sum(votes_col), F.count("*")).first()
    if not total_votes or not seats:
        return parties.withColumn("seats", F.lit(0).cast("bigint"))
    share = F.col(votes_col) / total_votes
    base_seats = parties.withColumn(
        "seats", F.floor(share * max(seats - n_parties, 0) + 0.5)
    )
    remaining_seats = seats - base_seats.agg(F.sum("seats")).first()[0]
    next_seats = F.sequence(
        F.col("seats") + 1, F.floor(share * (seats + n_parties) + 0.5) + 1
    )
    candidates = base_seats.select(key, votes_col, F.explode(next_seats).alias("seat"))
    ranked = number_rows(
        candidates, [(F.col(votes_col) / (2 * F.col("seat") - 1)).desc(), key], "rank"
    )
    extra_seats = (
        ranked.filter(F.col("rank") <= remaining_seats)
        .groupBy(key)
        .agg(F.count("*").alias("won"))
    )
    return (
        base_seats.join(extra_seats, key, "left")
        .withColumn("seats", F.col("seats") + F.coalesce("won", F.lit(0)))
        .drop("won")
    )


def _apportion(
    shards: DataFrame, weights: DataFrame, settings: MixSettings
) -> tuple[DataFrame, int]:
    """Return the shards with ``quota`` (in blocks), ``source_size`` and ``target`` added, and the block size."""
    weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    targets = _capped_targets(
        sizes.join(weights, "source", "left").fillna({"weight": 0}), settings
    )
    total, n_sources = targets.agg(
        F.coalesce(F.sum(F.round("target").cast("bigint")), F.lit(0)), F.count("*")
    ).first()
    block_size = max(
        1,
        min(settings.block_size, total // (_MIN_BLOCKS_PER_SOURCE * max(n_sources, 1))),
    )
    source_quotas = sainte_lague(targets, "source", "target", round(total / block_size))
    return (
        _shard_quotas(
            LookupTable.of(source_quotas).join_to(shards, "source", ["part"])
        ),
        block_size,
    )


def _capped_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until no more sources reach their cap."""
    sources, total = checkpoint_with_metrics(sources, F.sum("source_size"))
    cap = settings.max_copies * F.col("source_size")
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= scale * weight
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), scale * weight)
            )
        scale = max(
            scale, (settings.budget * total - (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _shard_quotas(shards: DataFrame) -> DataFrame:
    """Add ``quota``, splitting a source's blocks across shards by size. Cumulative rounding preserves the total."""
    cumulative_size = F.sum("shard_size").over(
        Window.partitionBy("source").orderBy("part")
    )

    def to_blocks(size: Column) -> Column:
        return F.round(F.try_divide(size, "source_size") * F.col("seats")).cast(
            "bigint"
        )

    quota = to_blocks(cumulative_size) - to_blocks(
        cumulative_size - F.col("shard_size")
    )
    return shards.select(
        "source", "part", "shard_size", "source_size", "target", quota.alias("quota")
    )


def _compute_sample_ranges(
    sample_keys: DataFrame, block_size: int, settings: MixSettings
) -> DataFrame:
    """Return each shard's full epochs (``rounds``) and the key range (``first``, ``last``) that gets an extra copy.

    ``last`` is null if the range is empty. If the range ends partway through the rows of one sample key, ``last_rows``
    is the number of those rows it includes.
    """
    shard_window = Window.partitionBy(*_SHARD_KEYS).orderBy("lot")
    running_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    epoch_size = F.greatest("shard_size", F.lit(1))
    quota_size = F.col("quota") * block_size
    first_block = F.pmod(
        F.xxhash64(F.lit(settings.seed), *_SHARD_KEYS),
        trunc_div(epoch_size + block_size - 1, block_size),
    )
    is_capped = F.col("target") >= settings.max_copies * F.col("source_size")
    epochs = F.least(
        F.when(~is_capped, trunc_div(quota_size, epoch_size)),
        F.lit(settings.max_copies),
    )

    sample_keys = sample_keys.withColumns(
        {
            "offset": F.sum("length").over(running_window) - F.col("length"),
            "rounds": epochs,
        }
    )
    start = F.max(
        F.when(F.col("offset") <= first_block * block_size, F.struct("offset", "lot"))
    ).over(full_window)
    sample_keys = sample_keys.withColumn("start", start).withColumn(
        "place", F.pmod(F.col("offset") - F.col("start.offset"), epoch_size)
    )
    midpoints_covered = F.ceil(
        F.try_divide(quota_size % epoch_size - F.col("place"), F.col("lot.size")) - 0.5
    )
    in_range = (F.col("rounds") < settings.max_copies) & (midpoints_covered > 0)
    end = F.struct(
        "place",
        "lot",
        F.when(midpoints_covered < F.col("rows"), midpoints_covered).alias("rows"),
    )
    ranges = sample_keys.groupBy(
        *_SHARD_KEYS,
        "source_size",
        "target",
        "rounds",
        F.col("start.lot").alias("first"),
    )
    ranges = ranges.agg(F.max(F.when(in_range, end)).alias("end"))
    return ranges.withColumns(
        {"last": F.col("end.lot"), "last_rows": F.col("end.rows")}
    ).drop("end")


def _with_copies(rows: DataFrame, sample_ranges: LookupTable) -> DataFrame:
    """Add ``copies``. Row numbering is only needed in the rare case that a range ends partway through a sample key."""

    def add_copies(df: DataFrame, has_extra_copy: Column) -> DataFrame:
        copies = (
            F.when(F.col("size") == 0, 0)
            .when(has_extra_copy, F.col("rounds") + 1)
            .otherwise(F.col("rounds"))
        )
        return df.select(*rows.columns, copies.cast("int").alias("copies"))

    rows = rows.join(sample_ranges.join_side(), _SHARD_KEYS)
    from_first = F.col("lot") >= F.col("first")
    up_to_last = F.col("lot") <= F.col("last")
    in_range = F.when(
        F.col("first") > F.col("last"), from_first | up_to_last
    ).otherwise(from_first & up_to_last)
    if sample_ranges.rows.filter(F.col("last_rows").isNotNull()).isEmpty():
        return add_copies(rows, in_range)

    is_split_key = F.col("last_rows").isNotNull() & (F.col("lot") == F.col("last"))
    boundary_rows = rows.filter(is_split_key).withColumns(
        {"shard": F.struct(*_SHARD_KEYS), "serial": F.monotonically_increasing_id()}
    )
    ranked = number_rows_per_group(
        checkpoint(boundary_rows),
        "shard",
        [F.xxhash64(F.col("doc").cast("string")), "serial"],
        "turn",
    )
    return add_copies(rows.filter(~is_split_key), in_range).union(
        add_copies(ranked, F.col("turn") <= F.col("last_rows"))
    )
