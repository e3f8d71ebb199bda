"""Strict JSON parsing, and helpers that update one member of an object without changing the others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    schema_of_variant,
    size,
    substring_index,
    try_element_at,
    when,
)

# JSON whitespace characters, as a SQL literal.
WHITESPACE = r"' \t\r\n'"

# Maps the SQL types reported by a VARIANT to JSON types. Unlisted types are numbers.
_JSON_TYPES = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'OBJECT', 'object', 'ARRAY', 'array')"

# Matches a string (with its trailing colon if it is a key), a number, a run of other characters, or a bracket.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+(?:"(?:[ \t\r\n]*+:)?)?|[-0-9][-+.eE0-9]*+|[^-"\[\]{}0-9]++|.'
_NUMBER = r"\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][-+]?[0-9]++)?\z"
# Spark's parser rejects 1,000 levels of nesting, numbers of 1,000 digits and keys of 50,000 characters.
_SAFE_DEPTH = 500
_SAFE_NUMBER_LENGTH = 900
_SAFE_KEY_LENGTH = 20_000


def evaluate_once(sql: str) -> str:
    """Wrap a SQL expression in a single-row generator so that it is evaluated only once.

    Spark pushes down a filter on a projected column by inlining the column's expression, but stops at a
    generator. Codegen also starts a new Java method there, which keeps each method small enough to compile.
    """
    return f"explode(array({sql}))"


def with_json_variant(
    df: DataFrame, json_col: str, output_col: str, only_if: Column | None = None
) -> DataFrame:
    """Parse ``json_col`` into a new VARIANT column, which is null unless the input is exactly one strict JSON value.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, the input is wrapped
    in an array followed by its checksum: the parser only finds the checksum if nothing trails the value.

    Rejected input that is long enough to have hit a parser limit is rewritten to fit the limits and parsed again.

    As a side effect, enables duplicate keys in VARIANT values for the session. The last occurrence is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    candidates = (
        json_col,
        f"IF(octet_length({json_col}) > {_SAFE_NUMBER_LENGTH}, {_fit_parser_limits_sql(json_col)}, NULL)",
    )
    parsed_pair = coalesce(
        *(
            expr(f"try_parse_json(concat('[', {sql}, ',', xxhash64({json_col}), ']'))")
            for sql in candidates
        )
    )
    variant_sql = f"IF(try_variant_get(_pair, '$[1]', 'bigint') = xxhash64({json_col}), variant_get(_pair, '$[0]'), NULL)"
    parsed_df = df.withColumn(
        "_pair", parsed_pair if only_if is None else when(only_if, parsed_pair)
    )
    return parsed_df.selectExpr(
        *df.columns, f"{evaluate_once(variant_sql)} AS {output_col}"
    )


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into a new key-to-VARIANT map column, or null unless it is exactly one strict JSON object."""
    members_sql = evaluate_once("try_cast(_tree AS MAP<STRING, VARIANT>)")
    return with_json_variant(df, json_col, "_tree").selectExpr(
        *df.columns, f"{members_sql} AS {output_col}"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: string, number, boolean, null, object or array."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(expr(_JSON_TYPES), sql_type), lit("number"))


def append_json_member(json_col: str, key: Column, value: Column) -> Column:
    """Append a member to the non-empty JSON object in ``json_col``, overriding any member with the same key.

    All other members are preserved verbatim. ``key`` must not require escaping and ``value`` must be JSON text.
    """
    trimmed = f"trim(TRAILING {WHITESPACE} FROM {json_col})"
    return concat(
        expr(f"left({trimmed}, length({trimmed}) - 1)"),
        lit(',"'),
        key,
        lit('":'),
        value,
        lit("}"),
    )


def replace_json_number(json_col: str, key: str, new_value: Column) -> Column:
    """Replace the value of the top-level numeric member ``key`` of the JSON object in ``json_col``.

    Search stores reject duplicate keys, so the effective (last) occurrence is replaced in place.
    """
    is_key = f"scan.depth = 1 AND endswith(token, ':') AND try_cast({_parse_key_sql('token')} AS STRING) = '{key}'"
    # The number is the first non-whitespace token after the key.
    value_index = expr(f"""aggregate(
            {_tokenize_sql(json_col)},
            named_struct('seen', 0, 'depth', 0, 'place', -1),
            (scan, token) -> named_struct(
                'seen', scan.seen + 1,
                'depth', scan.depth + {_depth_change_sql("token")},
                'place', IF({is_key} OR scan.place = scan.seen AND trim(BOTH {WHITESPACE} FROM token) = '',
                            scan.seen + 1, scan.place))
        ).place""")
    tokens = expr(_tokenize_sql(json_col))
    prefix = F.slice(tokens, 1, value_index)
    suffix = F.slice(tokens, value_index + 2, size(tokens))
    return concat_ws("", prefix, new_value.cast("string"), suffix)


def _fit_parser_limits_sql(json_col: str) -> str:
    """Build SQL that rewrites JSON to fit Spark's parser limits. The result is valid if and only if the input is.

    Oversized numbers become the nearest double, and oversized keys become their digest. Deeply nested values are
    validated separately and then dropped.
    """
    tokens_sql = f"""transform({_tokenize_sql(json_col)}, token -> CASE
        WHEN length(token) > {_SAFE_NUMBER_LENGTH} AND token RLIKE r'{_NUMBER}'
            THEN replace(string(double(token)), 'Infinity', '1e999')
        WHEN length(token) > {_SAFE_KEY_LENGTH} AND token LIKE '"%:'
             AND length(to_json({_parse_key_sql("token")})) > {_SAFE_KEY_LENGTH}
            THEN concat('"', sha2(token, 256), '":')
        ELSE token END)"""
    # ``parts`` is a stack of the text scanned so far, split at each multiple of the safe depth, innermost part first.
    depth_limited_sql = f"""aggregate(
        {tokens_sql},
        named_struct('depth', 0, 'parts', array('')),
        (scan, token) -> named_struct(
            'depth', scan.depth + {_depth_change_sql("token")},
            'parts', CASE
                WHEN token IN ('[', '{{') AND (scan.depth + 1) % {_SAFE_DEPTH} = 0 THEN array(token) || scan.parts
                WHEN token IN (']', '}}') AND scan.depth % {_SAFE_DEPTH} = 0 AND size(scan.parts) > 1
                    THEN array(scan.parts[1] || IF(try_parse_json(scan.parts[0] || token) IS NULL, '?', '[]'))
                         || slice(scan.parts, 3, size(scan.parts))
                ELSE array(scan.parts[0] || token) || slice(scan.parts, 2, size(scan.parts)) END),
        scan -> IF(size(scan.parts) = 1, scan.parts[0], NULL))"""
    return rf"IF(regexp_count({json_col}, r'[\[{{]') < {_SAFE_DEPTH}, array_join({tokens_sql}, ''), {depth_limited_sql})"


def _tokenize_sql(json_col: str) -> str:
    return f"regexp_extract_all({json_col}, r'{_TOKEN}', 0)"


def _depth_change_sql(token: str) -> str:
    return f"CASE WHEN {token} IN ('[', '{{') THEN 1 WHEN {token} IN (']', '}}') THEN -1 ELSE 0 END"


def _parse_key_sql(token: str) -> str:
    return f"try_parse_json(left({token}, length({token}) - 1))"
