"""Source-to-Spark type mapping. `column` is a column definition with `type_name` and `scale`."""

from collections.abc import Callable
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    NumericType,
    StructField,
)

from rowtide.functions import wire
from rowtide.functions.jsontext import JsonNode

# Source type names grouped by target Spark type. All other types map to string.
_SOURCE_TYPES = {
    "bigint": ("BIGINT", "TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER", "YEAR"),
    "double": ("DOUBLE", "FLOAT"),
    "boolean": ("BOOLEAN",),
    "decimal": ("DECIMAL", "NUMERIC"),
    "date": ("DATE",),
    "timestamp_ntz": ("DATETIME",),
}
# Optional suffixes of numeric type names. Only an unsigned BIGINT needs a wider Spark type.
_UNSIGNED = (" UNSIGNED", " ZEROFILL", " UNSIGNED ZEROFILL")
_WIDE_INTEGER = "decimal(20,0)"
# A decimal is stored with the first of these scales that represents it exactly.
_DECIMAL_SCALES = (6, 18, 30, 0)


def spark_type(column: Column) -> Column:
    """Return the DDL name of the Spark type for a source column."""
    ddl_names = {name: F.lit(name) for name in (_WIDE_INTEGER, *_SOURCE_TYPES)}
    decimal_ddl = F.format_string("decimal(38,%d)", F.zeroifnull(column["scale"]))
    return _match_column_type(
        column, ddl_names | {"decimal": decimal_ddl}, F.lit("string")
    )


def to_column_definition(field: StructField) -> dict:
    """Convert a Spark field to a source column definition."""
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        decimal_attrs = {"size": data_type.precision, "scale": data_type.scale}
        return {"name": field.name, "type_name": "DECIMAL"} | decimal_attrs
    spark_name = data_type.simpleString()
    is_numeric = isinstance(data_type, NumericType)
    source_names = (
        [spark_name.upper()] if is_numeric else _SOURCE_TYPES.get(spark_name, ["TEXT"])
    )
    return {"name": field.name, "type_name": source_names[0]}


def decode(node: JsonNode, column: Column) -> Column:
    """Decode a row image field to a variant of the column's type, or null on a type mismatch."""

    def to_exact_decimal(digits: Column) -> Column:
        scale = F.zeroifnull(column["scale"])
        return F.coalesce(
            *[
                wire.scaled_decimal(digits, scale, s).cast("variant")
                for s in _DECIMAL_SCALES
            ]
        )

    decoders = {
        _WIDE_INTEGER: F.when(
            node.kind().rlike(r"^BIGINT|,0\)$"), node.cast(_WIDE_INTEGER)
        ),
        "bigint": node.integer(),
        "double": node.typed(DoubleType()),
        "boolean": node.typed(BooleanType()),
        "decimal": _apply_steps(node.string(), wire.unscaled_digits, to_exact_decimal),
        "date": _apply_steps(node.integer(), wire.wire_date),
        "timestamp_ntz": _apply_steps(
            node.integer(), lambda millis: wire.wire_datetime(millis)
        ),
    }
    variants = {name: decoder.cast("variant") for name, decoder in decoders.items()}
    decoded = _match_column_type(column, variants, node.string().cast("variant"))
    return F.when(_has_type(node, column), node.variant()).otherwise(decoded)


def cast_to_column_type(node: JsonNode, column: Column) -> Column:
    """Cast a decoded value to a variant of the column's new type, or null if the cast fails."""
    casts = {
        name: node.cast(name).cast("variant")
        for name in (_WIDE_INTEGER, *_SOURCE_TYPES)
    }
    integer_digits = F.length(
        F.ltrim(node.cast("decimal(38,0)").cast("string"), F.lit("-0"))
    )
    number = F.when(node.kind().rlike("^(DECIMAL|BIGINT)"), node.variant()).otherwise(
        F.coalesce(
            *[node.cast(f"decimal(38,{scale})").cast("variant") for scale in (18, 0)]
        )
    )
    decimal = F.when(integer_digits + F.zeroifnull(column["scale"]) <= 38, number)
    converted = _match_column_type(
        column, casts | {"decimal": decimal}, node.cast("string").cast("variant")
    )
    return F.when(_has_type(node, column), node.variant()).otherwise(converted)


def _has_type(node: JsonNode, column: Column) -> Column:
    """Return whether a value already has the column's type and needs no cast.

    Never true for decimals, whose type name includes precision and scale.
    """
    kinds = {name: F.lit(name.upper()) for name in _SOURCE_TYPES}
    kinds = {_WIDE_INTEGER: kinds["decimal"]} | kinds
    return node.kind() == _match_column_type(column, kinds, F.lit("STRING"))


def _apply_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply the steps in order, evaluating each input once even if it is referenced repeatedly."""
    return reduce(F.transform, steps, F.array(value))[0]


def _match_column_type(
    column: Column, exprs_by_type: dict[str, Column], default: Column
) -> Column:
    """Return the first expression whose Spark type matches the source column, or `default`."""
    type_name = column["type_name"]
    case_expr = F.when(
        ~type_name.isin(*chain(*map(_source_type_names, exprs_by_type))).eqNullSafe(
            True
        ),
        default,
    )
    for name, expr in exprs_by_type.items():
        case_expr = case_expr.when(type_name.isin(_source_type_names(name)), expr)
    return case_expr


def _source_type_names(spark_name: str) -> list[str]:
    if spark_name == _WIDE_INTEGER:
        return [f"BIGINT{suffix}" for suffix in _UNSIGNED]
    return [
        name + suffix
        for name in _SOURCE_TYPES[spark_name]
        for suffix in ("", *_UNSIGNED)
    ]
