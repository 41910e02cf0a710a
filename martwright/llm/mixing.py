"""Sample a corpus so that its token distribution matches target marginals on several attributes.

Sampling rates are computed by iterative proportional fitting (Deming and Stephan, 1940) over cells,
the observed combinations of attribute values. Only built-in Spark functions are used, and only a
few aggregates are collected to the driver.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from martwright.llm.corpus import deduplicate_by_id, deterministic_uniform
from martwright.operators.joins import skew_aware_join
from martwright.sources.storage import materialize, materialize_counted

log = logging.getLogger(__name__)

# Without a cap, the weight of a cell that cannot reach its target would grow until it overflows.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class TargetMarginal:
    """Target share of all tokens for each value of an attribute.

    Values listed in ``shares`` get fixed shares. All other values, including null, split the
    remainder in proportion to their token count raised to ``exponent``: 1 preserves their
    proportions and 0 makes them uniform. The share of a value absent from the data is redistributed
    to the others.
    """

    attribute: Column
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("Shares must not be negative or add up to more than 1")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a data mix.

    ``budget`` is the size of the mix as a fraction of the corpus's tokens, and ``max_rate`` caps
    the expected number of copies of any document. If the marginals cannot all be met, a value with
    too few tokens is sampled at the maximum rate, and the last marginal is matched most closely.
    Fitting stops when a sweep over the marginals changes less than ``tolerance`` of the mix's
    tokens, or after ``max_sweeps``.
    """

    margins: Mapping[str, TargetMarginal]
    budget: float = 0.5
    max_rate: float = 1.0
    tolerance: float = 1e-3
    max_sweeps: int = 30
    seed: int = 0


def token_count(text: Column) -> Column:
    """Count the words in a text plus one end token, so an empty or null text counts as 1."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint") + 1


def vocabulary_topic(text: Column, num_topics: int = 8) -> Column:
    """Derive a proxy topic label by bucketing the MinHash of the text's long words.

    Texts with more long words in common are more likely to share a topic. Texts with none get 0.
    """
    long_words = regexp_extract_all(text, lit(r"(?<!\S)\S{7,}"), 0)
    min_hash = array_min(transform(long_words, lambda word: xxhash64(word)))
    return coalesce(pmod(min_hash, lit(num_topics)), lit(0))


def sample_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, cell, n_tokens, rate, copies, row)`` for every document, sampled or not.

    ``cell`` holds the attribute values as strings, ``rate`` is the expected number of copies,
    ``copies`` is the number sampled, and ``row`` is a struct of all input columns, whatever their
    names.

    Null is treated as a regular attribute value, and null text as empty. Rows with a null id are
    dropped, rows are deduplicated by id, and empty input gives an empty result. Duplicate texts are
    sampled independently, based on a hash of their ids.
    """
    attributes = (
        marginal.attribute.cast("string").alias(name)
        for name, marginal in config.margins.items()
    )
    annotated = deduplicate_by_id(docs).select(
        col("doc_id").cast("bigint"),
        struct(*attributes).alias("cell"),
        token_count(col("text")).alias("n_tokens"),
        struct("*").alias("row"),
    )
    cells = annotated.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))
    with_rates = skew_aware_join(
        annotated, rake_sampling_rates(cells, config).select("cell", "rate"), "cell"
    )
    copies = ceil(
        col("rate") - deterministic_uniform(col("doc_id"), f"mix {config.seed}")
    ).cast("int")
    return with_rates.select(
        "doc_id", "cell", "n_tokens", "rate", copies.alias("copies"), "row"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per copy sampled by :func:`sample_mix`, with the original columns."""
    sampled = sample_mix(docs, config).select(
        explode(array_repeat("row", "copies")).alias("row")
    )
    return sampled.select("row.*")


def rake_sampling_rates(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Fit a sampling ``rate`` for each ``(cell, tokens)`` row and add it as a column.

    Each sweep is materialized to keep query plans short and to limit recomputation to one sweep if
    an executor is lost.
    """
    cells, cell_count = materialize_counted(cells, "cells")
    if cell_count == 0:
        return cells.withColumn("rate", lit(0.0))
    targets = {name: _target_tokens(cells, name, config) for name in config.margins}
    rate = least("weight", lit(float(config.max_rate)))
    cells = cells.withColumns(
        dict.fromkeys(["weight", "rate"], lit(float(config.budget)))
    )
    for _ in range(config.max_sweeps):
        for name in config.margins:
            cells = _scale_to_marginal(cells, name, targets[name], rate)
        token_delta = F.sum(F.abs(rate - col("rate")) * col("tokens"))
        observation = Observation()
        mix_tokens = F.sum(rate * col("tokens"))
        cells = cells.observe(
            observation, token_delta.alias("moved"), mix_tokens.alias("mixed")
        )
        cells = materialize(cells.withColumn("rate", rate), "cells")
        if observation.get["moved"] <= config.tolerance * observation.get["mixed"]:
            break
    else:
        log.warning(
            "The sampling rates had not settled after %d sweeps", config.max_sweeps
        )
    return cells.select("cell", "tokens", "rate")


def _target_tokens(cells: DataFrame, name: str, config: MixConfig) -> Column:
    """Build the target token count expression for an attribute ``value``, given its ``supply``."""
    marginal = config.margins[name]
    shares = create_map(*map(lit, chain(*marginal.shares.items()))).cast(
        "map<string, double>"
    )
    fixed_share = try_element_at(shares, col("value")[name])
    free_weight = when(fixed_share.isNull(), F.pow("supply", lit(marginal.exponent)))
    value_totals = cells.groupBy(_attribute_value(name)).agg(
        F.sum("tokens").alias("supply")
    )
    total_tokens, total_fixed, total_free = value_totals.agg(
        F.sum("supply"), F.sum(fixed_share), F.sum(free_weight)
    ).first()
    if total_free:
        share = coalesce(
            fixed_share, free_weight / total_free * max(0.0, 1 - (total_fixed or 0))
        )
    else:
        share = fixed_share / (total_fixed or 1)
    return share * (config.budget * total_tokens)


def _scale_to_marginal(
    cells: DataFrame, name: str, target: Column, rate: Column
) -> DataFrame:
    """Scale each cell's weight by the ratio of target to current tokens for its attribute value."""
    value_totals = cells.groupBy(_attribute_value(name)).agg(
        F.sum("tokens").alias("supply"), F.sum(rate * col("tokens")).alias("mixed")
    )
    factor = coalesce(try_divide(target, col("mixed")), lit(1.0))
    factors = value_totals.select("value", factor.alias("by"))
    with_factors = cells.select("*", _attribute_value(name)).join(factors, "value")
    weight = least(col("weight") * col("by"), lit(_MAX_WEIGHT))
    return with_factors.select("cell", "tokens", weight.alias("weight"), "rate")


def _attribute_value(name: str) -> Column:
    # Wrap the value in a struct to make the join key null-safe.
    return struct(col("cell")[name].alias(name)).alias("value")
