"""Raw ``lat,lon,name`` lines as typed points, with a reason for every line that is not one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    trim,
    when,
)

from arcmatch.functions.sphere import is_invalid_position

HEADER = "lat,lon,name"
BAD_STATUSES = ("malformed", "not_a_number", "out_of_range")

# Possessive quantifiers prevent catastrophic backtracking and stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'({_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_point_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``status`` to every line, and populate ``lat``, ``lon`` and ``name`` where it is 'ok'.

    The other statuses are 'header', 'malformed' (null, or not three fields), 'not_a_number' and
    'out_of_range'. Fields may be quoted, with inner quotes doubled; backslashes are literal.
    Spark's CSV reader cannot distinguish these cases, and accepts 'NaN' or '1f' as numbers.
    """
    line = col(column)
    names = ("lat", "lon", "name")
    raw_fields = {
        name: regexp_extract(line, _RECORD_PATTERN, group)
        for group, name in enumerate(names, 1)
    }
    typed_fields = {
        "lat": _parse_number(_unquote("lat")),
        "lon": _parse_number(_unquote("lon")),
        "name": nullif(_unquote("name"), lit("")),
    }
    status = (
        when(line == HEADER, "header")
        .when(line.isNull() | ~line.rlike(_RECORD_PATTERN), "malformed")
        .when(col("lat").isNull() | col("lon").isNull(), "not_a_number")
        .when(is_invalid_position(), "out_of_range")
        .otherwise("ok")
    )
    valid_fields = (
        when(col("status") == "ok", col(name)).alias(name) for name in names
    )
    parsed_df = (
        lines.withColumns(raw_fields)
        .withColumns(typed_fields)
        .withColumn("status", status)
    )
    return parsed_df.select(*lines.columns, "status", *valid_fields)


def _unquote(column: str) -> Column:
    field = col(column)
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _parse_number(text: Column) -> Column:
    return regexp_extract(trim(text), _NUMBER_PATTERN, 0).try_cast("double")
