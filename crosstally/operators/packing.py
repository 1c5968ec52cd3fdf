"""Lossless dictionary encoding and bit packing for large shuffles, as in the cleaning pipeline.

The caller supplies a *dictionary* of expected values for each answer column. Each answer is encoded
in a few bits of one integer, and only out-of-dictionary strings are stored in full. Unlike a row
hash, the encoding is collision-free.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from crosstally.functions.sql_text import (
    Scalar,
    sql_array,
    sql_list,
    sql_literal,
    sql_name,
)
from crosstally.operators.cleaning import nullify_missing_markers
from crosstally.runtime.workspace import materialize

Dictionaries = Mapping[str, Collection[str]]

_PACKED_BITS = 63


@dataclass(frozen=True)
class _BitField:
    """A column's bit field: 0 is out-of-dictionary, 1 is null, and dictionary codes start at 2."""

    dictionary: Sequence[str]
    offset: int

    @property
    def width(self) -> int:
        return (len(self.dictionary) + 1).bit_length()

    def write(self, column: str, missing: Collection[str]) -> str:
        cases = (
            f"WHEN {column} = {sql_literal(value)} THEN {code}L"
            for code, value in enumerate(self.dictionary, start=2)
        )
        is_present = f"NOT IN ({sql_list(missing)})" if missing else "IS NOT NULL"
        code = f"CASE {' '.join(cases)} WHEN {column} {is_present} THEN 0L ELSE 1L END"
        return f"shiftleft({code}, {self.offset})"

    def read(self, decoded_values: Sequence[Scalar]) -> str:
        code = f"INT(shiftright(_slots, {self.offset}) & {2**self.width - 1})"
        return f"get(array({sql_list([None, None, *decoded_values])}), {code})"


@dataclass(frozen=True)
class PackedRows:
    """Bit-packed rows, or groups of identical rows.

    In ``groups``, the packed columns are stored as one integer, ``_slots``, and an array of
    out-of-dictionary strings, ``_unlisted``, which is null for most rows.
    """

    groups: DataFrame
    columns: Sequence[str]
    slots: Mapping[str, _BitField]

    @property
    def keys(self) -> list[str]:
        """The columns of ``groups`` that match if and only if the original columns match."""
        unpacked = [name for name in self.columns if name not in self.slots]
        return [*unpacked, "_unlisted", "_slots"] if self.slots else unpacked

    def stored(self, **derived: Column) -> "PackedRows":
        """Materialize the rows to shared storage, for jobs that read them repeatedly.

        ``derived`` columns are stored with them and may reference columns that are not packed.
        """
        return replace(
            self, groups=materialize(self.groups.withColumns(derived), "packed-rows")
        )

    def split(self) -> tuple["PackedRows", "PackedRows"]:
        """Split into rows whose packed values are all in-dictionary or null, and all other rows."""
        encoded = isnull("_unlisted") if self.slots else lit(True)
        return tuple(
            replace(self, groups=self.groups.filter(cond))
            for cond in (encoded, ~encoded)
        )

    def unpack(
        self, scales: Mapping[str, Mapping[str, int]] | None = None
    ) -> DataFrame:
        """Return the decoded original columns, followed by the aggregates and derived columns.

        Packed columns named in ``scales`` are decoded directly to scale codes instead of strings.
        """
        exprs = {name: sql_name(name) for name in self.columns}
        for index, (name, slot) in enumerate(self.slots.items()):
            if scales and name in scales:
                exprs[name] = slot.read(
                    [scales[name].get(answer) for answer in slot.dictionary]
                )
            else:
                exprs[name] = (
                    f"coalesce({slot.read(slot.dictionary)}, get(_unlisted, {index}))"
                )
        excluded = {*self.columns, "_slots", "_unlisted"}
        return self.groups.selectExpr(
            *(f"{expr} AS {sql_name(name)}" for name, expr in exprs.items()),
            *(sql_name(name) for name in self.groups.columns if name not in excluded),
        )


def pack_rows(
    df: DataFrame,
    columns: Sequence[str],
    dictionaries: Dictionaries | None = None,
    missing: Collection[str] = (),
) -> PackedRows:
    """Bit-pack ``columns``, treating values in ``missing`` as null. Other columns pass through.

    Columns that have no dictionary or do not fit in the remaining bits are left unpacked.
    """
    slots, used_bits = {}, 0
    for name in columns:
        if dictionaries and name in dictionaries:
            slot = _BitField(
                [value for value in dictionaries[name] if value not in missing],
                used_bits,
            )
            if used_bits + slot.width <= _PACKED_BITS:
                slots[name], used_bits = slot, used_bits + slot.width

    rows = nullify_missing_markers(
        df, missing, [name for name in columns if name not in slots]
    )
    if slots:
        bits = {
            sql_name(name): slot.write(sql_name(name), missing)
            for name, slot in slots.items()
        }
        unlisted = sql_array(
            f"IF({value} = 0, {name}, NULL)" for name, value in bits.items()
        )
        rows = rows.selectExpr(
            *(sql_name(name) for name in df.columns if name not in slots),
            f"IF(least(1L, {', '.join(bits.values())}) = 0, {unlisted}, NULL) AS _unlisted",
            f"{' | '.join(bits.values())} AS _slots",
        )
    return PackedRows(rows, columns, slots)


def group_equal_rows(
    df: DataFrame,
    columns: Sequence[str],
    aggregate: Column,
    dictionaries: Dictionaries | None = None,
    missing: Collection[str] = (),
) -> PackedRows:
    """Group by the packed ``columns`` and aggregate, treating values in ``missing`` as null.

    Columns that have no dictionary or do not fit in the remaining bits are compared unpacked.
    ``aggregate`` may reference columns that are not packed.
    """
    packed = pack_rows(df, columns, dictionaries, missing)
    keys = [sql_name("_key" if name == "_slots" else name) for name in packed.keys]
    # Return the slots as an aggregate to block predicate pushdown of later filters on answers.
    # Below the shuffle, each filter would re-evaluate the whole packing expression.
    aggregates = (
        [aggregate, F.expr("max(_key) AS _slots")] if packed.slots else [aggregate]
    )
    rows = packed.groups.withColumnRenamed("_slots", "_key")
    return replace(packed, groups=rows.groupBy(*keys).agg(*aggregates).drop("_key"))
