"""Parse raw CSV lines of agency files into typed listing rows.

Lines arrive as rows (file_name, line_no, line_id, line).  Line 1 of a file
is its header; the header fixes which field holds which column, so column
order may differ between files.  Everything is a JVM-side expression: the
quote-aware split is a regular expression, types are checked with patterns
before casting, and each file's header travels by a join on file_name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .csv import LISTING_CSV_COLUMNS

DECIMAL_COLUMNS = ("surface", "distance_km")
INTEGER_COLUMNS = ("bedrooms", "bathrooms", "year_built", "price")
TEXT_COLUMNS = ("city", "kind", "garage", "garden")
NULL_TOKENS = ("", "NaN", "n/a")

# A comma outside double quotes: followed by an even number of quotes.
_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def _clean_field(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    body = F.when(quoted, F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"')).otherwise(f)
    return F.when(body.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(body)


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: the 0-based field position of each of the ten columns (NULL if the header is bad)."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(F.split(F.trim(F.regexp_replace(_strip_cr(F.regexp_replace("line", "^\\uFEFF", "")),
                                                    r"(?U)^\s+|\s+$", "")), ","),
                    lambda x: F.lower(F.trim(F.regexp_replace(x, r"(?U)^\s+|\s+$", "")))).alias("names"))
    expected = sorted(LISTING_CSV_COLUMNS)
    ok = (F.size("names") == len(expected)) & (F.array_sort("names") == F.array(*[F.lit(c) for c in expected]))
    pos = [F.when(ok, F.array_position("names", c) - 1).cast("int").alias(f"__pos_{c}") for c in LISTING_CSV_COLUMNS]
    return head.select("file_name", ok.alias("__header_ok"), *pos)


def copy_bounds(heads: DataFrame) -> DataFrame:
    """Per file_name from its header lines: [__h1, __h2) line_id range of the first copy, and __head (line)."""
    ranked = heads.groupBy("file_name").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("line_id", "line"))), 1, 2).alias("h"))
    return ranked.select("file_name", F.col("h")[0]["line_id"].alias("__h1"), F.col("h")[0]["line"].alias("__head"),
                         F.when(F.size("h") > 1, F.col("h")[1]["line_id"]).alias("__h2"))


def parse_body(lines: DataFrame, bounds: DataFrame, how: str = "inner") -> DataFrame:
    """Typed data lines of first copies, given ``copy_bounds``; reason NULL when accepted.

    With ``how="left"``, lines of files without a header line are kept and rejected.
    """
    headers = header_positions(bounds.select("file_name", F.lit(1).alias("line_no"), F.col("__head").alias("line")))
    meta = bounds.select("file_name", "__h1", "__h2").join(headers, "file_name")
    body = lines.where(F.col("line_no") > 1).join(meta, "file_name", how)
    keep = F.col("__h1").isNull() | (F.col("line_id") >= F.col("__h1")) & (F.col("__h2").isNull() | (F.col("line_id") < F.col("__h2")))
    body = body.where(keep).withColumn("__line", _strip_cr(F.col("line")))
    body = body.where(F.trim(F.regexp_replace("__line", r"(?U)\s+", "")) != "")
    fields = F.transform(F.split(F.col("__line"), _SPLIT, -1), _clean_field)
    body = body.withColumn("__fields", fields)
    raw = {c: F.try_element_at("__fields", F.col(f"__pos_{c}") + 1) for c in LISTING_CSV_COLUMNS}
    typed, bad = {}, []
    for c in LISTING_CSV_COLUMNS:
        v = raw[c]
        if c in DECIMAL_COLUMNS:
            valid = v.isNull() | v.rlike(_DECIMAL)
            typed[c] = F.when(v.rlike(_DECIMAL), v.cast("double"))
        elif c in INTEGER_COLUMNS:
            valid = v.isNull() | (v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())
            typed[c] = F.when(v.rlike(_INTEGER), v.try_cast("bigint"))
        else:
            valid = F.lit(True)
            typed[c] = v
        bad.append(F.when(~valid, F.lit(f"bad_{c}")))
    reason = (F.when(F.col("__header_ok").isNull() | ~F.col("__header_ok"), F.lit("bad_header"))
              .when(F.size("__fields") != len(LISTING_CSV_COLUMNS), F.lit("field_count"))
              .otherwise(F.coalesce(*bad)))
    return body.select("file_name", "line_no", "line_id", "line",
                       *[typed[c].alias(c) for c in LISTING_CSV_COLUMNS], reason.alias("reason"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """All data lines of first copies with typed columns and a rejection reason (NULL if accepted)."""
    heads = lines.where(F.col("line_no") == 1).select("file_name", "line_id", "line")
    return parse_body(lines, copy_bounds(heads), how="left")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *LISTING_CSV_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line_id", "line", "reason")
