"""Declarative field validation rules, and filters for valid and invalid rows."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

# Maps each supported per-field config key to the `FieldRule` attribute it sets.
SETTING_TO_ATTRIBUTE = {
    "type": "type",
    "nullable": "nullable",
    "values": "values",
    "range": "bounds",
}


@dataclass(frozen=True)
class FieldRule:
    """Constraints on a column: data type, nullability, allowed values and range.

    Violation names are prefixed with `subject`, which defaults to the column name:
    `<subject>_missing` (suffix set by `if_null`), `<subject>_not_allowed` and
    `<subject>_out_of_range`.
    """

    name: str
    type: str
    nullable: bool = True
    values: tuple | None = None
    bounds: tuple[float, float] | None = None
    subject: str | None = None
    if_null: str = "missing"

    def conditions(self) -> dict[str, Column]:
        """Map each violation name to its pass condition. Conditions never evaluate to null."""
        column = col(self.name)
        subject = self.subject or self.name
        conditions = {}
        if not self.nullable:
            conditions[f"{subject}_{self.if_null}"] = column.isNotNull()
        if self.values is not None:
            conditions[f"{subject}_not_allowed"] = column.isNull() | column.isin(
                *self.values
            )
        if self.bounds is not None:
            conditions[f"{subject}_out_of_range"] = column.isNull() | column.between(
                *self.bounds
            )
        return conditions


def apply_rule_overrides(
    rules: Sequence[FieldRule],
    overrides: Mapping[str, Mapping],
    dtypes: Mapping[str, str],
) -> tuple[FieldRule, ...]:
    """Return `rules` with per-column `overrides` applied. Unspecified settings are unchanged.

    Raises ValueError for a column not in `dtypes` or a setting not in `SETTING_TO_ATTRIBUTE`,
    and TypeError if an override declares a type that differs from `dtypes`.
    """
    rules_by_name = {rule.name: rule for rule in rules}
    for name, settings in overrides.items():
        if name not in dtypes:
            raise ValueError(f"there is no field {name!r} to set rules for")
        if unknown_keys := sorted(settings.keys() - SETTING_TO_ATTRIBUTE.keys()):
            raise ValueError(f"unknown rules for {name}: {', '.join(unknown_keys)}")
        if settings.get("type", dtypes[name]) != dtypes[name]:
            raise TypeError(
                f"{name} is declared as {settings['type']}, found {dtypes[name]}"
            )
        changes = {
            SETTING_TO_ATTRIBUTE[setting]: (
                tuple(value) if isinstance(value, list) else value
            )
            for setting, value in settings.items()
        }
        rules_by_name[name] = replace(
            rules_by_name.get(name, FieldRule(name, dtypes[name])), **changes
        )
    return tuple(rules_by_name.values())


def filter_valid_rows(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(
        reduce(operator.and_, _build_conditions(df, rules).values(), lit(True))
    )


def filter_invalid_rows(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return the rows that fail any rule, with comma-separated violation names in `violations`."""
    violations = [
        when(~condition, name)
        for name, condition in _build_conditions(df, rules).items()
    ]
    return df.withColumn("violations", concat_ws(",", *violations)).filter(
        "violations != ''"
    )


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing, failing) by an ad hoc condition. Null counts as failing."""
    is_valid = coalesce(condition, lit(False))
    return df.filter(is_valid), df.filter(~is_valid)


def _build_conditions(df: DataFrame, rules: Sequence[FieldRule]) -> dict[str, Column]:
    dtypes = dict(df.dtypes)
    for rule in rules:
        if dtypes.get(rule.name) != rule.type:
            actual_type = dtypes.get(rule.name, "no such column")
            raise TypeError(
                f"{rule.name} is declared as {rule.type}, found {actual_type}"
            )
    return {
        name: condition
        for rule in rules
        for name, condition in rule.conditions().items()
    }
