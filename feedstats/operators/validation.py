"""Strict parsing of JSON payloads into typed columns, with a rejection reason for each invalid payload.

``from_json`` cannot distinguish a missing key from a null, or ``"12"`` from ``12``. A VARIANT can, but building
one per row would dominate the cost of most jobs. Plain payloads (flat objects without escapes) therefore take a
regex fast path, and only the rest fall back to VARIANT parsing. Both paths produce the same results.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedstats.functions.json_text import WHITESPACE, evaluate_once, with_json_variant
from feedstats.schemas import INTEGER, NUMBER, TEXT, Field

Layouts = Mapping[str, Sequence[Field]]

# Rejection reasons in order of precedence. Only the first match is reported.
EMPTY = "empty"
MALFORMED_JSON = "malformed_json"
NOT_OBJECT = "not_object"
UNKNOWN_LAYOUT = "unknown_layout"
MISSING_KEY = "missing_key"
NULL_NUMERIC = "null_numeric"
TYPE_MISMATCH = "type_mismatch"

# Characters that must be escaped in a JSON string. Java matches a character class faster without a range in it.
_NEEDS_ESCAPE = r'"\\' + "".join(rf"\x{code:02x}" for code in range(0x20))
# JSON values that need no unescaping and cannot overflow.
_PLAIN_STRING = f'"[^{_NEEDS_ESCAPE}]*"'
_PLAIN_VALUES = {
    TEXT: f"{_PLAIN_STRING}|null",
    INTEGER: r"-?(?:[1-9][0-9]{0,14}|0)",
    NUMBER: r"-?(?:[1-9][0-9]{0,99}|0)(?:\.[0-9]+)?(?:[eE][-+]?[0-9][0-9]?)?",
}
_ANY_PLAIN_VALUE = f"{_PLAIN_VALUES[NUMBER]}|{_PLAIN_VALUES[TEXT]}|true|false"


@dataclass(frozen=True)
class _TargetColumn:
    """An output column and its source field in each layout that defines one."""

    column: str
    kind: str
    fields: Mapping[str, Field]

    @property
    def token(self) -> str:
        """Name of the temporary column holding a plain payload's raw token, which is empty if the key is absent."""
        return f"_token_{self.column}"

    @property
    def member(self) -> str:
        """Name of the temporary column holding the fallback VARIANT value, which is null if the key is absent."""
        return f"_member_{self.column}"

    def is_required(self, layout_col: str) -> str:
        return _build_in_sql(
            layout_col, (name for name, field in self.fields.items() if field.required)
        )

    def is_mismatched(self) -> str:
        """Return a SQL predicate that is true if the VARIANT value is present but has the wrong type."""
        sql_type = f"schema_of_variant({self.member})"
        double_sql = f"try_cast({self.member} AS DOUBLE)"
        if self.kind == TEXT:
            return f"{sql_type} NOT IN ('STRING', 'VOID')"
        type_checks = {
            INTEGER: f"try_cast({self.member} AS BIGINT) = {double_sql}",
            NUMBER: f"abs({double_sql}) < double('Infinity')",
        }
        return f"{self.member} IS NOT NULL AND ({sql_type} IN ('STRING', 'BOOLEAN') OR ({type_checks[self.kind]}) IS NOT TRUE)"

    def value(self) -> str:
        # Strip the quotes by byte position to avoid scanning the string's characters.
        unquoted_sql = (
            f"substring(binary({self.token}), 2, octet_length({self.token}) - 2)"
        )
        plain_sql = (
            f"CAST({unquoted_sql if self.kind == TEXT else self.token} AS {self.kind})"
        )
        value_sql = f"""CASE WHEN _plain THEN IF({self.token} = '' OR {self.token} = 'null', NULL, {plain_sql})
                         WHEN reason IS NULL THEN try_cast({self.member} AS {self.kind}) END"""
        # VARIANT normalises negative zero. Adding zero does the same on the fast path.
        return f"{value_sql}{' + 0D' if self.kind == NUMBER else ''} AS {self.column}"


def validate(
    df: DataFrame, json_col: str, layouts: Layouts, layout_col: str
) -> DataFrame:
    """Add the fields parsed from ``json_col`` and a rejection ``reason``, which is null for valid payloads.

    ``layout_col`` holds the name of the layout to validate each row against. A payload is valid if it is
    exactly one strict JSON object with all required keys at its top level, finite JSON numbers for the
    numeric fields and strings or nulls for the others. Duplicate keys resolve to the last value. The
    parsed fields of a rejected row are null.
    """
    targets = _build_target_columns(layouts)
    tokenised_df = _parse_plain_payloads(df, json_col, layouts, layout_col, targets)
    validated_df = _add_rejection_reason(
        _parse_variant_payloads(tokenised_df, json_col, layout_col, targets),
        json_col,
        layouts,
        layout_col,
        targets,
    )
    return validated_df.selectExpr(
        *df.columns, *(target.value() for target in targets), "reason"
    )


def _build_target_columns(layouts: Layouts) -> list[_TargetColumn]:
    fields_by_column: dict[tuple[str, str], dict[str, Field]] = {}
    for name, fields in layouts.items():
        for field in fields:
            fields_by_column.setdefault((field.column, field.kind), {})[name] = field
    return [
        _TargetColumn(column, kind, fields)
        for (column, kind), fields in fields_by_column.items()
    ]


def _parse_plain_payloads(
    df: DataFrame,
    json_col: str,
    layouts: Layouts,
    layout_col: str,
    targets: Sequence[_TargetColumn],
) -> DataFrame:
    """Add a token column per target and a ``_plain`` flag for payloads that are both plain and valid."""
    tokens_sql = _build_case_sql(
        layout_col,
        {
            name: _plain_tokens_sql(json_col, fields, targets)
            for name, fields in layouts.items()
        },
    )
    has_required_keys = " AND ".join(
        f"({target.token} <> '' OR NOT {target.is_required(layout_col)})"
        for target in targets
    )
    return df.selectExpr("*", rf"split({tokens_sql}, '\n') AS _lines").selectExpr(
        "*",
        *(
            f"get(_lines, {index}) AS {target.token}"
            for index, target in enumerate(targets, start=1)
        ),
        f"(get(_lines, 0) <> '' AND {has_required_keys}) IS TRUE AS _plain",
    )


def _plain_tokens_sql(
    json_col: str, fields: Sequence[Field], targets: Sequence[_TargetColumn]
) -> str:
    """Build SQL that extracts a plain payload's closing brace and each target's token, one per line.

    Any other payload produces empty lines.
    """
    key_patterns = [f'"{re.escape(field.key)}"' for field in fields]
    known_patterns = [
        f"{key}: ?({_PLAIN_VALUES[field.kind]})"
        for key, field in zip(key_patterns, fields)
    ]
    unknown_pattern = (
        f"(?!{'|'.join(key_patterns)}){_PLAIN_STRING}: ?(?:{_ANY_PLAIN_VALUE})"
    )
    member_pattern = "|".join([*known_patterns, unknown_pattern])
    # A possessive quantifier uses no stack space, so an object may have any number of members.
    object_pattern = rf'\{{(?:(?:{member_pattern})(?:, ?(?=")|(?=\}})))++(\}})\z'
    group_refs = {
        field.column: f"${index}" for index, field in enumerate(fields, start=1)
    }
    replacement = r"\n".join(
        [
            f"${len(fields) + 1}",
            *(group_refs.get(target.column, "") for target in targets),
        ]
    )
    return rf"regexp_replace({json_col}, r'\A(?:{object_pattern}|(?s:.*))', '{replacement}')"


def _parse_variant_payloads(
    df: DataFrame, json_col: str, layout_col: str, targets: Sequence[_TargetColumn]
) -> DataFrame:
    """Parse non-plain payloads into a ``_tree`` VARIANT, an ``_object`` struct and a member column per target."""
    struct_fields = dict.fromkeys(
        f"`{field.key}`: VARIANT"
        for target in targets
        for field in target.fields.values()
    )
    member_exprs = {
        target.member: _build_case_sql(
            layout_col,
            {name: f"_object.`{field.key}`" for name, field in target.fields.items()},
        )
        for target in targets
    }
    return (
        with_json_variant(df, json_col, "_tree", only_if=expr("NOT _plain"))
        .selectExpr(
            "*", f"try_cast(_tree AS STRUCT<{', '.join(struct_fields)}>) AS _object"
        )
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in member_exprs.items()))
    )


def _add_rejection_reason(
    df: DataFrame,
    json_col: str,
    layouts: Layouts,
    layout_col: str,
    targets: Sequence[_TargetColumn],
) -> DataFrame:
    """Add a ``reason`` column with the first failed check, or null if the payload is valid."""
    rejection_rules = {
        EMPTY: [f"coalesce(trim(BOTH {WHITESPACE} FROM {json_col}), '') = ''"],
        MALFORMED_JSON: ["_tree IS NULL"],
        NOT_OBJECT: ["_object IS NULL"],
        UNKNOWN_LAYOUT: [f"{_build_in_sql(layout_col, layouts)} IS NOT TRUE"],
        MISSING_KEY: [
            f"{target.member} IS NULL AND {target.is_required(layout_col)}"
            for target in targets
        ],
        NULL_NUMERIC: [
            f"is_variant_null({target.member})"
            for target in targets
            if target.kind != TEXT
        ],
        TYPE_MISMATCH: [target.is_mismatched() for target in targets],
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, conditions in rejection_rules.items()
        for condition in conditions
    )
    validated_df = df.selectExpr(
        "*", f"CASE WHEN _plain THEN NULL {when_clauses} END AS _reason"
    )
    return validated_df.selectExpr("*", f"{evaluate_once('_reason')} AS reason")


def _build_case_sql(column: str, sql_by_value: Mapping[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{value}' THEN {sql}" for value, sql in sql_by_value.items()
    )
    return f"CASE {column} {when_clauses} END"


def _build_in_sql(column: str, values: Iterable[str]) -> str:
    in_list = ", ".join(f"'{value}'" for value in values)
    return f"({column} IN ({in_list}))" if in_list else "false"
