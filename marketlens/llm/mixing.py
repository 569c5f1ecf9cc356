"""Mix sources to target weights by upsampling small sources and downsampling large ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, explode, expr, lit, sequence

from marketlens.functions.sql import exprs, literal, aliased_columns
from marketlens.llm.cube import balanced_sample
from marketlens.llm.documents import (
    select_input_columns,
    deduplicate_by_id,
    texts_by_id,
    temp_column_name,
)
from marketlens.llm.words import WHITESPACE_DELIMITED_WORD_PATTERN
from marketlens.llm.workspace import Workspace, stored
from marketlens.operators.ordered import with_global_row_number


@dataclass(frozen=True)
class Mixture:
    """Mixture settings: target `volume` times the corpus word count, with each source capped at `max_epochs` epochs."""

    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def cyclic_source_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order and null last."""
    sources = docs.selectExpr("string(source) AS source").distinct()
    weight_sql = f"array({', '.join(literal(float(weight)) for weight in pattern)})[int((rank - 1) % {len(pattern)})]"
    return with_global_row_number(sources, [asc_nulls_last("source")], "rank").select(
        "source", *aliased_columns(weight=weight_sql)
    )


def _with_target_sizes(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing any excess over a source's cap to the others."""
    word_budget = (
        mixture.volume * sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
    )
    cap_sql = f"double({mixture.max_epochs} * source_size)"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight > 0 AND {literal(words_per_weight)} * weight >= {cap_sql}"
        totals = sources.selectExpr(
            f"sum(if({is_capped}, {cap_sql}, 0))", f"sum(if({is_capped}, 0, weight))"
        )
        capped_words, uncapped_weight = totals.first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumns(
                exprs(target=f"least({literal(words_per_weight)} * weight, {cap_sql})")
            )
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def plan_mixture(
    docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Returns `doc_id`, `size` in words, the source's `source_size` and `target`, `taken`, `copies` and `source`.

    For a source allocated 1.3 epochs, each document gets one copy, plus a second with probability 0.3. The
    sample is balanced on word and document counts, so the source's total words `taken` are within half a
    document of its target.

    A null source is treated as a regular source. Sources without a positive `weight` get no copies, and
    duplicate weights count once. Null texts and texts without words have size 0 and are sampled normally,
    unless their entire source has size 0. Rows are deduplicated by id, null ids are dropped and other columns
    are ignored. Empty input returns no rows.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key_sql = "struct(string(source) AS source) AS key"
    word_count_sql = f"bigint(coalesce(regexp_count(text, {literal(WHITESPACE_DELIMITED_WORD_PATTERN)}), 0)) AS size"
    source_weights = weights.groupBy(expr(join_key_sql)).agg(
        *aliased_columns(weight="max(nanvl(double(weight), 0))")
    )
    with Workspace() as workspace:
        doc_sizes = workspace.store(
            texts_by_id(docs, "source").selectExpr(
                "doc_id", join_key_sql, word_count_sql
            )
        )
        source_sizes = (
            doc_sizes.groupBy("key")
            .agg(*aliased_columns(source_size="sum(size)"))
            .join(source_weights, "key", "left")
        )
        source_targets = _with_target_sizes(
            workspace.store(
                source_sizes.withColumns(exprs(weight="greatest(weight, 0)"))
            ),
            mixture,
        )
        epoch_columns = exprs(
            source="key.source", epochs="coalesce(try_divide(target, source_size), 0)"
        )
        doc_epochs = workspace.store(
            doc_sizes.join(source_targets, "key").withColumns(epoch_columns)
        )
        sampling_units = doc_epochs.select(
            "size",
            *aliased_columns(
                id="doc_id", stratum="source", probability="epochs - floor(epochs)"
            ),
        )
        sampled = balanced_sample(
            sampling_units.filter("probability > 0"), mixture.seed
        ).selectExpr("id AS doc_id", "1 AS extra")
        copies_sql = "int(floor(epochs)) + coalesce(extra, 0)"
        plan = doc_epochs.join(sampled, "doc_id", "left").withColumns(
            exprs(copies=copies_sql, taken=f"({copies_sql}) * size")
        )
        return stored(
            plan.select(
                "doc_id", "size", "source_size", "target", "taken", "copies", "source"
            )
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Replicate or drop each document according to the mixture plan, preserving all input columns."""
    copies_column = temp_column_name()
    plan = (
        plan_mixture(docs, weights, mixture)
        .filter("copies > 0")
        .select("doc_id", col("copies").alias(copies_column))
    )
    selected_docs = deduplicate_by_id(docs).join(plan, "doc_id")
    return select_input_columns(
        selected_docs.withColumn(
            copies_column, explode(sequence(lit(1), copies_column))
        ),
        docs,
    )
