"""Validation of incoming rows against a table's rules.

Incoming rows have an `intake_id`, which defines their order, and any of the table's non-key columns, as strings or
already typed. A column that is absent or contains the string `DEFAULT` is treated as omitted and takes its default.
Explicit nulls are preserved and can only violate the `required` rule.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailyard.functions.clock import moment
from hailyard.functions.text import fold, is_email, parse_as_type
from hailyard.plans.combine import any_of, sum_of
from hailyard.plans.lookup import lookup_join, prefilter_by_keys
from hailyard.plans.scratch import materialize
from hailyard.sources.schemas import NOW, TEXT, YEAR, Field, Table
from hailyard.sources.tables import Tables

DEFAULT_SENTINEL = "DEFAULT"
ACCEPTED = "accepted"

# Valid ranges for scores and model years. A model year of 0 is also valid and means unknown.
LOWEST_SCORE, HIGHEST_SCORE = 1, 5
FIRST_YEAR, LAST_YEAR = 1901, 2155

# Columns in which the string DEFAULT is a literal value rather than a sentinel.
FREE_TEXT_COLUMNS = ("comment",)

# Row-level rejection reasons in order of precedence, mapped to the rules that trigger them.
DOMAIN_RULES = ("enum", "length", "type")
REJECTION_REASONS = {
    "required": ("required",),
    "domain": DOMAIN_RULES,
    "email": ("email",),
    "score": ("score",),
    "reference": ("reference",),
    "time_order": ("time_order",),
}


class RuleViolation(ValueError):
    """Raised when a row in an all-or-nothing batch fails validation."""


class Check(NamedTuple):
    """A validation rule applied to a single column."""

    rule: str
    column: str
    is_broken: Column


def is_valid_score(score: Column) -> Column:
    return score.between(LOWEST_SCORE, HIGHEST_SCORE)


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def _cast_to_field_type(raw: Column, is_text: bool, field: Field) -> Column:
    value = (
        parse_as_type(raw, field.type)
        if is_text and field.type != TEXT
        else raw.try_cast(field.type)
    )
    if field.type == YEAR:
        is_valid_year = value.between(FIRST_YEAR, LAST_YEAR) | (value == 0)
        return F.when(
            is_valid_year & raw.rlike(r"\A[0-9]{4}\z") if is_text else is_valid_year,
            value,
        )
    return value


@dataclass(frozen=True)
class Sent:
    """An input field's `raw` value, its `converted` value (null if conversion fails) and whether it was `omitted`."""

    field: Field
    raw: Column
    converted: Column
    omitted: Column
    may_not_convert: bool

    @classmethod
    def of(cls, rows: DataFrame, field: Field) -> "Sent":
        if field.name not in rows.columns:
            typed_null = F.lit(None).cast(field.type)
            return cls(
                field,
                typed_null,
                typed_null,
                omitted=F.lit(True),
                may_not_convert=False,
            )
        raw = F.col(field.name)
        raw_type = rows.schema[field.name].dataType
        omitted = (
            raw.eqNullSafe(DEFAULT_SENTINEL)
            if raw_type == TEXT and field.name not in FREE_TEXT_COLUMNS
            else F.lit(False)
        )
        needs_conversion = raw_type != field.type or field.type == YEAR
        converted = (
            _cast_to_field_type(raw, raw_type == TEXT, field)
            if needs_conversion
            else raw
        )
        return cls(field, raw, converted, omitted, needs_conversion)

    def value(self, now: datetime | None = None) -> Column:
        """Return the value to store: the default if omitted, otherwise the converted value (null on failure)."""
        default = (
            moment(now) if self.field.default is NOW else F.lit(self.field.default)
        )
        return F.when(self.omitted, default.cast(self.field.type)).otherwise(
            self.converted
        )

    def is_missing(self) -> Column:
        """Return whether the value is null, or omitted with no default."""
        return F.when(self.omitted, self.field.default is None).otherwise(
            self.raw.isNull()
        )

    def fails_to_convert(self) -> Column:
        return self.converted.isNull() & self.raw.isNotNull() & ~self.omitted

    def checks(self) -> Iterable[Check]:
        """Yield the checks implied by the field definition."""
        field = self.field
        if field.required:
            yield Check("required", field.name, self.is_missing())
        if field.allowed:
            yield Check(
                "enum", field.name, ~self.omitted & ~self.raw.isin(*field.allowed)
            )
        if field.max_length:
            yield Check(
                "length",
                field.name,
                ~self.omitted & (F.length(self.raw) > field.max_length),
            )
        if self.may_not_convert:
            yield Check("type", field.name, self.fails_to_convert())


def parse_raw_fields(
    rows: DataFrame, fields: Iterable[Field]
) -> tuple[DataFrame, dict[str, Sent]]:
    """Add each field's converted value as `_<name>`, so that strings are parsed only once.

    Returns the resulting DataFrame and a mapping from field name to `Sent`.
    """
    inputs = {field.name: Sent.of(rows, field) for field in fields}
    parsed = rows.withColumns(
        {f"_{name}": column.converted for name, column in inputs.items()}
    )
    return parsed, {
        name: replace(column, converted=F.col(f"_{name}"))
        for name, column in inputs.items()
    }


def row_checks(inputs: Mapping[str, Sent]) -> list[Check]:
    """Build all checks on these fields that don't depend on other rows."""
    checks = [check for column in inputs.values() for check in column.checks()]
    if "email" in inputs:
        checks.append(Check("email", "email", ~is_email(inputs["email"].value())))
    if "score" in inputs:
        checks.append(
            Check("score", "score", ~is_valid_score(inputs["score"].converted))
        )
    if "end_ts" in inputs:
        checks.append(
            Check(
                "time_order",
                "end_ts",
                inputs["end_ts"].converted <= inputs["start_ts"].converted,
            )
        )
    return checks


def reference_checks(
    rows: DataFrame, table: Table, tables: Tables, spread_by: str
) -> tuple[DataFrame, list[Check]]:
    """Join rows from `parse_raw_fields` to their parent tables, and return them with one check per foreign key."""
    joined, checks = rows, []
    for field in table.foreign_keys:
        join_key = f"_{field.name}"
        match_flag = f"_in_{field.parent}"
        parents = tables[field.parent].select(
            F.col(field.name).alias(join_key), F.lit(True).alias(match_flag)
        )
        joined = lookup_join(
            joined, parents, join_key, spread_by=spread_by, keys_of=rows
        )
        checks.append(
            Check(
                "reference",
                field.name,
                F.col(join_key).isNotNull() & F.col(match_flag).isNull(),
            )
        )
    return joined, checks


def conform(rows: DataFrame, table: Table, now: datetime | None = None) -> DataFrame:
    """Cast columns to the table's schema and apply defaults, preserving all rows and any extra columns.

    Values that fail conversion become null and are counted per row in `failed_values`.
    """
    parsed, inputs = parse_raw_fields(rows, table.values)
    values = {name: column.value(now) for name, column in inputs.items()}
    failure_count = sum_of(
        column.fails_to_convert().cast("int")
        for column in inputs.values()
        if column.may_not_convert
    )
    return parsed.withColumns({**values, "failed_values": failure_count}).drop(
        *(f"_{name}" for name in inputs)
    )


def _rejection_reasons(checks: list[Check]) -> list[Column]:
    """Return one column per entry in `REJECTION_REASONS`: the reason if any of its checks fail, otherwise null."""
    return [
        F.when(
            any_of(check.is_broken for check in checks if check.rule in rules), reason
        )
        for reason, rules in REJECTION_REASONS.items()
    ]


def get_validation_outcome(checks: list[Check]) -> Column:
    """Return the first rejection reason triggered by `checks`, or `accepted` if there is none."""
    return F.coalesce(*_rejection_reasons(checks), F.lit(ACCEPTED)).alias("outcome")


def with_failed_rules(
    rows: DataFrame, table: Table, tables: Tables, spread_by: str = "intake_id"
) -> DataFrame:
    """Add `failed_rules`, a comma-separated list of all row-level rejection reasons.

    `tables` provides the parent tables for foreign key checks. `spread_by` is the column used to salt hot keys.
    """
    parsed, inputs = parse_raw_fields(rows, table.values)
    joined, fk_checks = reference_checks(parsed, table, tables, spread_by)
    failed_rules = F.concat_ws(",", *_rejection_reasons(row_checks(inputs) + fk_checks))
    return joined.select(*rows.columns, failed_rules.alias("failed_rules"))


def unique_key(value: Column, field: Field) -> Column:
    """Normalize a value for uniqueness checks. String comparison ignores case, accents and trailing spaces."""
    return fold(value) if field.type == TEXT else value


def reject_duplicates(
    validated: DataFrame, key: Column, existing_keys: DataFrame
) -> DataFrame:
    """Set `outcome` to `duplicate` for accepted rows whose `key` is in `existing_keys` or an earlier accepted row.

    `existing_keys` must have a single column. The first occurrence of each key is found by aggregation and joined back
    on `intake_id`, so a placeholder value shared by many rows doesn't cause skew.
    """
    validated = materialize(validated)
    incoming_keys = validated.filter(is_accepted()).select(
        key.alias("_value"), "intake_id"
    )
    first_occurrences = (
        incoming_keys.unionByName(
            prefilter_by_keys(existing_keys.toDF("_value"), incoming_keys, "_value"),
            allowMissingColumns=True,
        )
        .groupBy("_value")
        .agg(
            F.min("intake_id").alias("intake_id"),
            F.every(F.col("intake_id").isNotNull()).alias("_won"),
        )
        .filter("_won")
        .drop("_value")
    )
    outcome = F.when(is_accepted() & F.col("_won").isNull(), "duplicate").otherwise(
        F.col("outcome")
    )
    return (
        validated.join(first_occurrences, "intake_id", "left")
        .withColumn("outcome", outcome)
        .drop("_won")
    )


def judge(rows: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Validate each row and add its `outcome`: the first rejection reason, `duplicate` or `accepted`."""
    parsed, inputs = parse_raw_fields(rows, table.values)
    joined, fk_checks = reference_checks(parsed, table, tables, spread_by="intake_id")
    validated = joined.select(
        *rows.columns, get_validation_outcome(row_checks(inputs) + fk_checks)
    )
    for field in table.values:
        if field.unique:
            existing_keys = tables[table.name].select(
                unique_key(F.col(field.name), field)
            )
            validated = reject_duplicates(
                validated,
                unique_key(Sent.of(rows, field).converted, field),
                existing_keys,
            )
    return validated


def require_valid(validated: DataFrame, table: Table) -> None:
    """Raise `RuleViolation` for the first rejected row, if any."""
    first_rejected = (
        validated.filter(~is_accepted())
        .select("intake_id", "outcome")
        .orderBy("intake_id")
        .first()
    )
    if first_rejected:
        raise RuleViolation(
            f"Row {first_rejected.intake_id} for {table.name} breaks the rule '{first_rejected.outcome}'"
        )


def enforce(
    rows: DataFrame, table: Table, tables: Tables, on_error: str = "fail"
) -> DataFrame:
    """Return the input rows with their validation `outcome`. Filter on `is_accepted()` to get the valid rows.

    With `on_error="fail"`, any rejected row raises `RuleViolation`. With `"quarantine"`, it is only flagged.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error is 'fail' or 'quarantine', not {on_error!r}")
    validated = judge(rows, table, tables)
    if on_error == "fail":
        validated = materialize(validated)
        require_valid(validated, table)
    return validated
