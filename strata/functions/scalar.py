"""Column -> Column helpers built only from native Spark expressions.

Nothing here runs Python per row: every function returns an expression that
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


# Local time with a numeric UTC offset, e.g. 2012-01-20 12:42:49-07:00.
OFFSET_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dirty_int(c: str | Column) -> Column:
    """'1,234' -> 1234 and '<10' -> 10: drop separators and '<', read a whole number."""
    cleaned = F.replace(F.replace(col(c), F.lit(","), F.lit("")), F.lit("<"), F.lit(""))
    return cleaned.cast("long")


def text_prefix(c: str | Column, n: int) -> Column:
    """First ``n`` characters."""
    return F.left(col(c), F.lit(n))


def text_after(c: str | Column, sep: str) -> Column:
    """Text after the first ``sep``; the whole text when ``sep`` is absent."""
    pos = F.instr(col(c), sep)
    return F.when(pos > 0, col(c).substr(pos + len(sep), F.lit(1 << 30))).otherwise(col(c))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove ``prefix`` when the text starts with it."""
    return F.when(col(c).startswith(prefix), F.substring(col(c), len(prefix) + 1, 1 << 30)).otherwise(col(c))


def safe_key(c: str | Column) -> Column:
    """Replace '/' with '_' so the text can serve as a document id."""
    return F.replace(col(c), F.lit("/"), F.lit("_"))


def strip_code_fences(c: str | Column) -> Column:
    """Remove every ```json opener, then every ```, then newlines; trim white space."""
    x = F.replace(col(c), F.lit("```json"), F.lit(""))
    x = F.replace(x, F.lit("```"), F.lit(""))
    x = F.replace(x, F.lit("\n"), F.lit(""))
    return F.regexp_replace(x, r"^\s+|\s+$", "")


def instant_to_utc(c: str | Column) -> Column:
    """An instant (TIMESTAMP) as UTC wall time (TIMESTAMP_NTZ), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), _epoch_ntz())


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def parse_utc(c: str | Column, pattern: str = OFFSET_TIME_PATTERN,
              fmt: str = "yyyy-MM-dd HH:mm:ssXXX") -> Column:
    """Local time with an offset -> UTC TIMESTAMP_NTZ; NULL when the text does not fit."""
    text = col(c)
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    return F.when(text.rlike(pattern), instant_to_utc(parsed))


def date_parts(c: str | Column) -> dict[str, Column]:
    return {"year": F.year(col(c)), "month": F.month(col(c)), "hour": F.hour(col(c))}


def year_start(c: str | Column) -> Column:
    """Year number -> 1 January of that year; NULL stays NULL."""
    return F.make_date(col(c), F.lit(1), F.lit(1))


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast text columns; with ``strict`` a bad value fails the job (ANSI), else becomes NULL."""
    return df.withColumns({
        name: (F.col(name).cast(t) if strict else F.col(name).try_cast(t)) for name, t in types.items()
    })


def shift_time(c: str | Column, amount: int, unit: str = "DAY") -> Column:
    """Add ``amount`` units (DAY, HOUR, SECOND, ...) to a date or timestamp."""
    return F.timestamp_add(unit.upper(), F.lit(amount), col(c))


def guarded_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b that survives NULL or zero counts: coalesce(a, 0) / greatest(b, 1)."""
    return F.coalesce(col(a), F.lit(0)).cast("double") / F.greatest(F.coalesce(col(b), F.lit(0)), F.lit(1))


def percent_rounded(a: str | Column, b: str | Column) -> Column:
    """round(a / b * 100) with halves to even (12.5 -> 12, 37.5 -> 38)."""
    return F.bround(F.try_divide(col(a).cast("decimal(38,10)") * 100, col(b).cast("decimal(38,10)")), 0).cast("int")


def json_object(*names: str, **exprs: Column) -> Column:
    """Compact JSON text of named columns in order; NULL fields are written as null."""
    fields = [F.col(n) for n in names] + [e.alias(k) for k, e in exprs.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_json(c: str | Column) -> Column:
    """The text as a variant if it is exactly one JSON value, else NULL.

    The JSON parser ignores what follows the first value. So the text is put in an array before its own
    hash: only if it is one whole value does the hash come second.
    """
    mark = F.xxhash64(col(c))
    pair = F.try_parse_json(F.concat(F.lit("["), col(c), F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, F.lit("$[1]"), "bigint") == mark, F.try_variant_get(pair, F.lit("$[0]"), "variant"))


def json_value(c: str | Column, path: str) -> Column:
    """Scalar at a JSON path as text; NULL when missing, malformed or not a scalar."""
    v = F.try_variant_get(parse_json(c), F.lit(path), "variant")
    is_scalar = ~F.schema_of_variant(v).startswith("OBJECT") & ~F.schema_of_variant(v).startswith("ARRAY")
    return F.when(v.isNotNull() & is_scalar, F.try_variant_get(v, F.lit("$"), "string"))


def json_query(c: str | Column, path: str) -> Column:
    """JSON fragment at a path, as JSON text (strings keep their quotes)."""
    v = F.try_variant_get(parse_json(c), F.lit(path), "variant")
    return F.when(v.isNotNull(), F.to_json(v))


def euclidean(a: str | Column, b: str | Column) -> Column:
    """Euclidean distance between two equally long numeric arrays."""
    sq = F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, v: acc + v))


def word_boundary_pattern(terms: list[str], case_insensitive: bool = False) -> str:
    """Java regex matching any term as a whole word.

    A word edge here means no letter or digit of any script and no underscore
    right before or after the term, spelled out instead of ``\\b`` so that
    accented letters count as letters.
    """
    import re

    alternation = "|".join(re.escape(t) for t in terms)
    flags = "(?i)" if case_insensitive else ""
    return flags + r"(?<![\p{L}\p{N}_])(?:" + alternation + r")(?![\p{L}\p{N}_])"


def md5_unit(c: str | Column) -> Column:
    """First 8 hex digits of MD5 of the text of ``c``, as a fraction in [0, 1)."""
    return F.conv(F.substring(F.md5(col(c).cast("string")), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
