"""Mix sources to target weights using water-filling, with a cap on how often each source is repeated.

A word budget is allocated to sources by weight. Any source that would exceed ``max_epochs`` is clamped, and its excess
is redistributed by weight among the others until none exceeds the cap. Each source contributes its full epochs, then
fills the remaining fractional epoch with documents in a seeded order, getting as close to the target as whole
documents allow. Sources stay in a DataFrame throughout, so there is no limit on their number.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns, double_array
from cohortspark.llm.corpus import PassthroughColumns, split_words
from cohortspark.operators.joins import join_many_to_one, join_null_safe
from cohortspark.operators.ordered import number_rows
from cohortspark.operators.partitions import repartition_small_input
from cohortspark.scratch import MaterializedResult, materialize, materialize_with_count
from cohortspark.session import create_small_dataframe

Weighting = Callable[[DataFrame], DataFrame]
"""A function that adds a ``weight`` column to a DataFrame with one row per ``source``."""

_SOURCE = "struct(source IS NULL AS is_null, coalesce(string(source), '') AS name)"


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> Weighting:
    """Return a weighting that looks up weights by source name, using ``default_weight`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = create_small_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_null_safe(sources, lookup, ["source"], "left").fillna(
            {"weight": float(default_weight)}
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.selectExpr("*", f"{_SOURCE} AS _name"), [], ["_name"], "_rank"
        )
        weight = f"{double_array(weights)}[int((_rank - 1) % {len(weights)})] AS weight"
        return ranked.selectExpr("* EXCEPT (_name, _rank)", weight)

    return add_weights


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets how many times each document is included. Document size is measured in words.

    Null text has size 0, long texts are never split, and a null source is treated as a regular source. Rows with the
    same id, text and source (null-safe) are all counted and get the same number of copies. Sources with weight 0 are
    excluded. If the budget cannot be met within the caps, all remaining sources stop at their cap. Empty input
    returns no rows. The result is deterministic for a given seed, regardless of partitioning.
    """

    docs: PassthroughColumns
    sized: MaterializedResult
    sources: DataFrame
    seed: int
    n_buckets: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weighting: Weighting,
        budget: float = 1,
        max_epochs: float = 2,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of ``budget`` times the corpus size. Each document gets at most ``ceil(max_epochs)`` copies."""
        passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
        hashed = _with_sampling_hash(
            repartition_small_input(passthrough.rows.drop(*passthrough.others)), seed
        )
        doc_sizes = materialize_with_count(
            hashed.selectExpr(
                "* EXCEPT (text)", f"bigint(size({split_words('text')})) AS size"
            )
        )
        weighted = weighting(
            doc_sizes.rows.groupBy("source").agg(*columns(source_size="sum(size)"))
        )
        full_epochs = "coalesce(floor(try_divide(target, source_size)), 0)"
        sources = water_fill(weighted, budget, max_epochs).select(
            "source_size", "target", *columns(_source=_SOURCE, _epochs=full_epochs)
        )
        n_buckets = math.isqrt(doc_sizes.n_rows) + 1
        cutoffs = _find_epoch_cutoffs(doc_sizes.rows, sources, n_buckets)
        return cls(
            passthrough,
            doc_sizes,
            materialize(sources.join(cutoffs, "_source", "left")),
            seed,
            n_buckets,
        )

    def allotments(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, per-source ``source_size`` and ``target``, words ``taken`` and ``copies``."""
        allocation_cols = columns(taken="size * _copies", copies="_copies")
        return self._with_copies(self.sized.rows).select(
            "doc_id", "size", "source_size", "target", *allocation_cols
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated once per planned copy and all columns preserved."""
        with_copies = self._with_copies(_with_sampling_hash(self.docs.rows, self.seed))
        return self.docs.restore(
            with_copies.selectExpr(
                "*", "explode(array_repeat(0, int(_copies))) AS _copy"
            )
        )

    def _with_copies(self, hashed: DataFrame) -> DataFrame:
        in_fractional_epoch = f"coalesce(struct(pmod(_draw, {self.n_buckets}) AS bucket, _draw) <= _last, false)"
        joined = join_many_to_one(
            self.sized._replace(rows=hashed),
            self.sources,
            ["_source"],
            spread_by="_draw",
        )
        return joined.selectExpr(
            "*", f"_epochs + int({in_fractional_epoch}) AS _copies"
        )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` from each source's ``weight`` and ``source_size``. Each iteration runs one small aggregation."""
    cap = f"{float(max_epochs)!r}D * source_size"
    sources = materialize(sources)
    level, prev_n_clamped = 0.0, None
    while True:
        is_clamped = f"weight * {level!r}D > {cap}"
        total_words, clamped_words, unclamped_weight, n_clamped = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_clamped}, {cap}, 0))",
            f"sum(IF({is_clamped}, 0, weight))",
            f"count_if({is_clamped})",
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return sources.selectExpr(
                "*", f"least(weight * {level!r}D, {cap}) AS target"
            )
        level = max(level, (budget * total_words - clamped_words) / unclamped_weight)
        prev_n_clamped = n_clamped


def _with_sampling_hash(docs: DataFrame, seed: int) -> DataFrame:
    return docs.selectExpr(
        "*", f"{_SOURCE} AS _source", f"xxhash64({seed:d}L, doc_id, text) AS _draw"
    )


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, n_buckets: int
) -> DataFrame:
    """Return each source's cutoff ``_last``: the last bucket and sampling hash included in its fractional epoch.

    Running bucket totals identify the bucket containing the cutoff, so only that bucket is sorted. With about sqrt(n)
    buckets for n documents, no task processes more than about sqrt(n) rows per source.
    """
    doc_sizes = doc_sizes.selectExpr(
        "_source", f"pmod(_draw, {n_buckets}) AS bucket", "_draw", "size"
    )
    buckets = (
        doc_sizes.groupBy("_source", "bucket")
        .agg(*columns(size="sum(size)"))
        .join(sources, "_source")
    )
    prefix_sum = "sum(size) OVER (PARTITION BY _source ORDER BY {}) - size"
    remaining = buckets.selectExpr(
        "*",
        f"target - _epochs * source_size - ({prefix_sum.format('bucket')}) AS wanted",
    )
    cutoff_buckets = remaining.filter("wanted > 0 AND wanted <= size").select(
        "_source", "bucket", "wanted"
    )

    candidates = doc_sizes.groupBy("_source", "bucket", "_draw").agg(
        *columns(size="sum(size)")
    )
    candidates = candidates.join(cutoff_buckets, ["_source", "bucket"])
    candidates = candidates.selectExpr(
        "*", f"{prefix_sum.format('_draw')} + size / 2 <= wanted AS is_taken"
    )
    cutoff_hash = f"coalesce(max(IF(is_taken, _draw, NULL)), {-(2**63)}L)"
    return candidates.groupBy("_source").agg(
        *columns(_last=f"struct(max(bucket) AS bucket, {cutoff_hash} AS _draw)")
    )
