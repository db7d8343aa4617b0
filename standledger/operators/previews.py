"""Low-cost previews of a large flat run before it is compiled: report sizes and a weighted sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from standledger.catalogue.rules import Rules
from standledger.functions.amounts import ratio, total
from standledger.functions.columns import aggregate, join_on, select_columns, row_hash
from standledger.functions.labels import CAUSE_COLUMNS, IS_DISTURBANCE
from standledger.operators import routing
from standledger.operators.totals import has_bit_sql, indicator_name
from standledger.sources.runs import FlatRun

#: 2 ** 15 HyperLogLog registers give distinct counts a standard error of about 0.6 percent.
_SKETCH_BITS = 15

_BLOCK = 1 << 20


def estimate_report_sizes(run: FlatRun, rules: Rules) -> DataFrame:
    """Return each flux indicator's exact ``input_rows`` and estimated ``report_rows`` and ``strata``.

    HyperLogLog sketches are built once per distinct indicator bitmask, and the few resulting
    sketches are merged per indicator. Only sketches are shuffled.
    """
    mask_words = routing.indicator_mask_sql(rules.fluxes, IS_DISTURBANCE)
    masks = {f"_mask{i}": word for i, word in enumerate(mask_words)}
    hashed_df = select_columns(
        routing.add_pool_masks_by_name(run["raw_fluxes"], rules.fluxes),
        [],
        **masks,
        report_rows=row_hash([*run.state, *CAUSE_COLUMNS]),
        strata=row_hash(run.classifiers),
    )
    estimate_columns = ("report_rows", "strata")
    sketch_exprs = {
        name: f"hll_sketch_agg({name}, {_SKETCH_BITS})" for name in estimate_columns
    }
    by_mask = aggregate(hashed_df, masks, input_rows="count(*)", **sketch_exprs)
    by_indicator = aggregate(
        by_mask.selectExpr(
            "*", f"explode(sequence(0, {len(rules.fluxes)})) AS place"
        ).where(has_bit_sql(list(masks), "place")),
        ["place"],
        input_rows="sum(input_rows)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in estimate_columns
        },
    )
    name = indicator_name(rules.fluxes, "place").alias("indicator")
    return by_indicator.select(name, "input_rows", *estimate_columns)


def yearly_flux_totals(fluxes: DataFrame) -> DataFrame:
    """Return each year's ``row_count``, total ``flux_tc`` and mean absolute flux (``mean_size``)."""
    return aggregate(
        fluxes,
        ["year"],
        row_count="count(*)",
        flux_tc=total("flux_tc"),
        mean_size="avg(abs(coalesce(flux_tc, 0)))",
    )


def weighted_sample(
    fluxes: DataFrame,
    yearly_totals: DataFrame,
    base_rate: float = 0.075,
    size_rate: float = 0.04,
) -> DataFrame:
    """Sample flux rows, adding an inverse-probability ``weight`` that makes sums unbiased.

    A row's inclusion probability is ``base_rate`` plus ``size_rate`` times its magnitude relative
    to the mean in ``yearly_totals``, which keeps a few very large values from dominating the error.
    The draw is a hash of the row's content and its index among duplicates, so duplicates are
    sampled independently and the sample is deterministic regardless of file layout or row order.
    """
    row_counts = aggregate(fluxes, fluxes.columns, _copies="count(*)")
    # Index duplicates in two steps, so that array size stays bounded however many there are.
    blocks = row_counts.selectExpr(
        "*", f"explode(sequence(0, _copies - 1, {_BLOCK})) AS _first"
    )
    block_end = f"least(_first + {_BLOCK}, _copies) - 1"
    indexed_df = blocks.selectExpr(
        "*", f"explode(sequence(_first, {block_end})) AS _copy"
    )
    hash_expr = row_hash([*fluxes.columns, "_copy"])
    draws_df = select_columns(
        indexed_df,
        fluxes.columns,
        _draw=f"shiftrightunsigned({hash_expr}, 11) / pow(2, 53)",
    )
    # Cast the mean to float to drop its low-order digits, which depend on summation order.
    yearly_means = select_columns(yearly_totals, ["year"], _mean="float(mean_size)")
    relative_size = f"coalesce({ratio('abs(flux_tc)', '_mean')}, 0)"
    probability = f"least(1, {base_rate}D + {size_rate}D * {relative_size})"
    sampled_df = join_on(draws_df, yearly_means, ["year"]).where(
        f"_draw < {probability}"
    )
    return select_columns(sampled_df, fluxes.columns, weight=f"1 / {probability}")


def sample_accuracy(sample: DataFrame, yearly_totals: DataFrame) -> DataFrame:
    """Compare each year's exact row count and sum with the sample's size and estimated sum."""
    estimates = aggregate(
        sample, ["year"], rows="count(*)", tonnes="sum(flux_tc * weight)"
    )
    return select_columns(
        join_on(yearly_totals, estimates, ["year"], "left"),
        ["year", "row_count", "flux_tc"],
        sample_rows="coalesce(rows, 0)",
        estimated_tc="coalesce(tonnes, 0)",
    )
