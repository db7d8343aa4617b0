"""Indicator totals in wide format: one row per group and one column per indicator.

A fact row contributes to several indicators, and a location has only a few dozen fact rows, so a
long table with a row per location and indicator is nearly as large as the fact table. In wide
format, each location is pre-aggregated to a single row before the first shuffle. Joins and
roll-ups then shuffle labels once per group instead of once per indicator, and the totals are
only unpivoted to report rows in the last step, by ``IndicatorTotals.rows``.

A bitmask records the indicators a row contributes to: integer *words* with one bit per indicator.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standledger.catalogue.rules import Formula, Indicator, PoolGroup
from standledger.functions.amounts import round_to_float, signed_sum
from standledger.functions.columns import aggregate, join_on, select_columns, quote_all
from standledger.sources.runs import get_batch_keys

#: Indicators per mask word, which also caps the number of sums that one fact row updates at once.
#: With many more, Spark codegen produces a method that is too large for the JVM to compile.
_BITS_PER_WORD = 52


def pack_bitmask(flags: Iterable[bool]) -> list[int]:
    """Pack one flag per indicator into mask words. Always returns at least one word."""
    flags = list(flags)
    words = [0] * _word_count(len(flags))
    for index, flag in enumerate(flags):
        words[index // _BITS_PER_WORD] |= flag << (index % _BITS_PER_WORD)
    return words


def pool_mask(pool_column: str, groups: Sequence[PoolGroup]) -> Column:
    """Look up the bitmask of the groups that contain the pool named in ``pool_column``.

    Null names and names not listed in any group only match wildcard groups.
    """
    names = sorted({name for group in groups for name in group.members})
    wildcard_mask = F.expr(
        _array_literal_sql(pack_bitmask(group.is_any for group in groups))
    )
    if not names:
        return wildcard_mask
    masks = ", ".join(
        _array_literal_sql(pack_bitmask(name in group for group in groups))
        for name in names
    )
    lookup = F.map_from_arrays(F.lit(names), F.expr(f"array({masks})"))
    return F.coalesce(F.try_element_at(lookup, pool_column), wildcard_mask)


def mask_words_sql(column: str, indicators: Sequence[Indicator]) -> list[str]:
    """Return a SQL expression for each word of a bitmask column."""
    return [f"{column}[{i}]" for i in range(_word_count(len(indicators)))]


def has_bit_sql(mask_words: Sequence[str], index_column: str) -> str:
    """Return a SQL predicate that tests the mask bit at each row's indicator index."""
    cases = " ".join(f"WHEN {i} THEN {word}" for i, word in enumerate(mask_words))
    return f"getbit(CASE {index_column} div {_BITS_PER_WORD} {cases} END, {index_column} % {_BITS_PER_WORD}) = 1"


def indicator_name(indicators: Sequence[Indicator], index_column: str) -> Column:
    names = F.lit([indicator.name for indicator in indicators]).cast("array<string>")
    return F.get(names, index_column)


@dataclass(frozen=True)
class IndicatorTotals:
    """Wide-format totals of ``indicators``, grouped by ``keys``.

    ``frame`` contains the keys, one sum per indicator, and a presence mask of the indicators with
    at least one contributing row. The mask distinguishes a sum of all-null values from a missing
    total. It is omitted when ``null_totals`` is false.
    """

    frame: DataFrame
    keys: Sequence[str]
    indicators: Sequence[Indicator]
    null_totals: bool = True

    @classmethod
    def of_facts(
        cls,
        facts: DataFrame,
        keys: Sequence[str],
        value_column: str,
        indicators: Sequence[Indicator],
        mask_words: Sequence[str],
    ) -> IndicatorTotals:
        """Sum ``value_column`` into the indicators set in each row's mask, given as SQL per word."""
        if len(mask_words) > 1:
            return cls._word_by_word(facts, keys, value_column, indicators, mask_words)
        totals = cls(
            select_columns(facts, [*keys, value_column], _seen0=mask_words[0]),
            keys,
            indicators,
        )
        sums = {
            c: f"sum({value_column}) FILTER (WHERE {_seen_bit_sql(i)})"
            for i, c in enumerate(totals._sums)
        }
        return totals.with_frame(
            aggregate(totals.frame, keys, **(totals.roll_up | sums))
        )

    @classmethod
    def _word_by_word(
        cls,
        facts: DataFrame,
        keys: Sequence[str],
        value_column: str,
        indicators: Sequence[Indicator],
        mask_words: Sequence[str],
    ) -> IndicatorTotals:
        """Aggregate a large catalogue by group and mask word, then pivot to one row per group."""
        exploded = facts.selectExpr(
            "*", f"posexplode(array({', '.join(mask_words)})) AS (_word, _bits)"
        )
        word_totals = cls.of_facts(
            exploded.where("_bits != 0"),
            [*keys, "_word"],
            value_column,
            indicators[:_BITS_PER_WORD],
            ["_bits"],
        )
        totals = cls(word_totals.frame, keys, indicators)
        sums = {
            column: f"sum(if(_word = {i // _BITS_PER_WORD}, _sum{i % _BITS_PER_WORD}, NULL))"
            for i, column in enumerate(totals._sums)
        }
        mask_exprs = {
            c: f"bit_or(if(_word = {i}, _seen0, 0L))"
            for i, c in enumerate(totals._seen)
        }
        return totals.with_frame(aggregate(totals.frame, keys, **sums, **mask_exprs))

    @property
    def roll_up(self) -> dict[str, str]:
        """The aggregate expressions that merge rows of ``frame``, keyed by column name."""
        sums = {column: f"sum({column})" for column in self._sums}
        return sums | {column: f"bit_or({column})" for column in self._seen}

    def amount(self, indicator: str) -> str:
        """Return SQL for one indicator's total in ``frame``; null where the total is missing."""
        return self._column_of.get(indicator, "double(NULL)")

    def amounts(self) -> str:
        """Return SQL for an array of all totals: null if missing, 0 if present but null."""
        columns = enumerate(self._sums)
        filled = (
            f"if({self._exists(i)}, coalesce({column}, 0), NULL)"
            for i, column in columns
        )
        return f"array({', '.join(filled)})"

    def with_frame(
        self, frame: DataFrame, keys: Sequence[str] | None = None
    ) -> IndicatorTotals:
        """Return a copy backed by ``frame``, e.g. after materializing or joining more ``keys``."""
        return replace(self, frame=frame, keys=self.keys if keys is None else keys)

    def with_area(self, areas: DataFrame, how: str = "inner") -> IndicatorTotals:
        """Join ``areas`` on the grouping keys, so that ``rows`` includes the ``area`` column."""
        return self.with_frame(
            join_on(self.frame, areas, self.keys, how), [*self.keys, "area"]
        )

    def where(self, condition: str) -> IndicatorTotals:
        return replace(self, frame=self.frame.where(condition))

    def by(
        self, keys: Sequence[str], count_column: str | None = None
    ) -> IndicatorTotals:
        """Roll up the totals by ``keys``.

        ``count_column`` adds a column for ``rows`` with the number of input totals in each result.
        """
        measures = self.roll_up
        if count_column:
            counts = (f"sum(int({self._exists(i)}))" for i in range(len(self._sums)))
            measures[count_column] = f"array({', '.join(counts)})"
        return replace(self, frame=aggregate(self.frame, keys, **measures), keys=keys)

    def above_zero(self) -> IndicatorTotals:
        """Drop the totals that are zero, negative or null."""
        positive_sums = {
            column: f"if({column} > 0, {column}, NULL)" for column in self._sums
        }
        return replace(
            self,
            frame=select_columns(self.frame, self.keys, **positive_sums),
            null_totals=False,
        )

    def restrict(self, mask_words: Sequence[str]) -> IndicatorTotals:
        """Keep only the indicators set in each row's mask, given as SQL per word."""
        mask_exprs = {
            column: f"{column} & {word}" for column, word in zip(self._seen, mask_words)
        }
        with_masks = select_columns(self.frame, [*self.keys, *self._sums], **mask_exprs)
        masked_sums = {
            column: f"if({_seen_bit_sql(i)}, {column}, NULL)"
            for i, column in enumerate(self._sums)
        }
        return replace(
            self,
            frame=select_columns(with_masks, [*self.keys, *self._seen], **masked_sums),
        )

    def compacted(self) -> IndicatorTotals:
        """Round each total to six decimals, then cast to a 32-bit float and back to double."""
        rounded = {column: f"double({round_to_float(column)})" for column in self._sums}
        return replace(
            self, frame=select_columns(self.frame, [*self.keys, *self._seen], **rounded)
        )

    def combine(
        self, formulas: Sequence[Formula], keys: Sequence[str]
    ) -> IndicatorTotals:
        """Aggregate signed sums of indicators by ``keys``. A sum is present if any term is."""
        result = replace(self, keys=keys, indicators=formulas)
        dtype = self.frame.schema[self._sums[0]].dataType
        terms = [
            [(self.amount(name), sign) for name, sign in f.terms] for f in formulas
        ] or [[]]
        sums = {
            column: f"sum({signed_sum(t, dtype)})"
            for column, t in zip(result._sums, terms)
        }
        merged_masks = {column: f"bit_or({column})" for column in self._seen}
        frame = aggregate(self.frame, keys, **sums, **merged_masks)
        if self.null_totals:
            mask_exprs = dict.fromkeys(result._seen, "0L")
            for index, formula in enumerate(formulas):
                bit = (
                    f"if({self._saw_any(formula)}, {1 << index % _BITS_PER_WORD}L, 0L)"
                )
                mask_exprs[f"_seen{index // _BITS_PER_WORD}"] += f" | {bit}"
            frame = select_columns(frame, [*keys, *result._sums], **mask_exprs)
        return replace(result, frame=frame)

    def rows(
        self,
        value_column: str,
        id_as: str | None = None,
        count_column: str | None = None,
    ) -> DataFrame:
        """Unpivot to one row per group and indicator.

        The output has an optional id, ``indicator``, the keys and ``value_column``.
        ``count_column`` includes the counts that ``by`` computed under that name. Batched runs
        are sorted by batch within each partition.
        """
        unpivot_expr = (
            f"posexplode(array({', '.join(self._sums)})) AS (_place, {value_column})"
        )
        exists = (
            has_bit_sql(self._seen, "_place")
            if self.null_totals
            else f"{value_column} IS NOT NULL"
        )
        name = indicator_name(self.indicators, "_place").alias("indicator")
        columns = [name, *quote_all([*self.keys, value_column])]
        if id_as:
            ids = ", ".join(str(indicator.id) for indicator in self.indicators)
            columns.insert(0, F.expr(f"int(get(array({ids}), _place)) AS {id_as}"))
        if count_column:
            columns.append(F.expr(f"{count_column}[_place] AS {count_column}"))
        batch_keys = get_batch_keys(self.frame)
        groups = (
            self.frame.sortWithinPartitions(*batch_keys) if batch_keys else self.frame
        )
        return groups.selectExpr("*", unpivot_expr).where(exists).select(*columns)

    @property
    def _sums(self) -> list[str]:
        return [f"_sum{i}" for i in range(max(1, len(self.indicators)))]

    @property
    def _seen(self) -> list[str]:
        num_words = _word_count(len(self.indicators)) if self.null_totals else 0
        return [f"_seen{i}" for i in range(num_words)]

    @property
    def _column_of(self) -> dict[str, str]:
        return {
            indicator.name: column
            for indicator, column in zip(self.indicators, self._sums)
        }

    def _exists(self, index: int) -> str:
        return (
            _seen_bit_sql(index)
            if self.null_totals
            else f"{self._sums[index]} IS NOT NULL"
        )

    def _saw_any(self, formula: Formula) -> str:
        names = {name for name, _ in formula.terms}
        mask_words = pack_bitmask(
            indicator.name in names for indicator in self.indicators
        )
        return " OR ".join(
            f"{column} & {word}L != 0" for column, word in zip(self._seen, mask_words)
        )


def _seen_bit_sql(index: int) -> str:
    return f"_seen{index // _BITS_PER_WORD} & {1 << index % _BITS_PER_WORD}L != 0"


def _word_count(num_indicators: int) -> int:
    return max(1, -(-num_indicators // _BITS_PER_WORD))


def _array_literal_sql(words: Iterable[int]) -> str:
    return f"array({', '.join(f'{word}L' for word in words)})"
