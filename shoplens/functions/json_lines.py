"""Strict classification of one-object JSON lines, entirely in the JVM.

``try_parse_json`` (Spark's VARIANT parser) decodes escapes and tells strings from
numbers and nulls, but like every Jackson-based reader it stops after the first
value and ignores whatever follows (``{"a": 1} x`` parses).  A line must be
*exactly one* JSON value, so a second check looks at the text with every string
literal blanked out: the first value must end where the text ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string literal (possessive, so long literals do not deepen the regex stack).
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# JSON's own white space: space, tab, line feed, carriage return.
JSON_WS_EDGES = r"\A[ \t\n\r]+|[ \t\n\r]+\z"
# A scalar with nothing after it, once string literals are blanked to "".
SCALAR_ALONE = r'\A(?:""|-?[0-9][0-9.eE+\-]*|true|false|null)\z'
BLANK_LINE = r"(?U)\A\s*\z"

# Refusal reasons, in the order they are tested.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING_USER_ID = "missing_user_id"
BAD_USER_ID = "bad_user_id"
MISSING_CATEGORY = "missing_category"
BAD_CATEGORY = "bad_category"


def is_blank(text: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return text.rlike(BLANK_LINE)


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _single_value(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: true when ``text`` holds nothing after its first JSON value.

    Meant for text that already parsed.  Fast path: a text that starts with
    ``{``, ends with ``}`` (JSON white space aside) and holds no other brace is
    one object with nothing after it, since the parsed object can only close at
    the one ``}``.  Otherwise, with string literals blanked, a container value is
    alone iff walking its brackets never goes below depth 0, returns to depth 0
    exactly once, and the text ends at that closing bracket.
    """
    raw = F.col(text)
    trimmed = F.btrim(raw, F.lit(" \t\n\r"))
    simple = (trimmed.startswith("{") & trimmed.endswith("}")
              & (_count(raw, "{") == 1) & (_count(raw, "}") == 1))
    staged = df.withColumn("__simple", simple)
    core = F.when(~F.col("__simple"),
                  F.regexp_replace(F.regexp_replace(raw, JSON_STRING, '""'), JSON_WS_EDGES, ""))
    staged = staged.withColumn("__core", core)
    brackets = F.split(F.regexp_replace(F.col("__core"), r"[^\[\]{}]", ""), "")

    def step(acc, ch):
        delta = F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
        depth = acc["depth"] + delta
        return F.struct(depth.alias("depth"),
                        (acc["closes"] + F.when((depth == 0) & (delta == -1), 1)
                         .otherwise(0)).alias("closes"),
                        (acc["negative"] | (depth < 0)).alias("negative"))

    walk = F.aggregate(brackets, F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closes"),
                                          F.lit(False).alias("negative")), step)
    core_col = F.col("__core")
    container = (core_col.rlike(r"\A[\[{]") & core_col.rlike(r"[\]}]\z")
                 & (walk["closes"] == 1) & (walk["depth"] == 0) & ~walk["negative"])
    alone = F.when(F.col("__simple"), F.lit(True)).otherwise(
        container | core_col.rlike(SCALAR_ALONE))
    return staged.withColumn(out, alone).drop("__simple", "__core")


def with_purchase_record(df: DataFrame, text: str = "text") -> DataFrame:
    """Classify non-blank purchase lines: add ``reason``, ``user_id`` and ``category``.

    ``reason`` is null for a valid line -- one JSON object whose ``user_id`` is a
    string and whose ``category`` is a string or null, other keys ignored -- and
    otherwise the first refusal that applies.  Decoded values keep escapes
    resolved and are never trimmed.  The line is parsed once; the later
    projections read the parsed value.
    """
    # Of a repeated key the last value counts, also in parts that are ignored.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn("__v", F.try_parse_json(F.col(text)))
    parsed = _single_value(parsed, text, "__alone")
    value = F.col("__v")
    staged = parsed.withColumns({
        "__first": F.regexp_extract(F.col(text), r"\A[ \t\n\r]*+(.)", 1),
        "__uid": F.variant_get(value, "$.user_id", "variant"),
        "__cat": F.variant_get(value, "$.category", "variant"),
    })
    uid, cat = F.col("__uid"), F.col("__cat")
    reason = (F.when(value.isNull() | ~F.col("__alone"), F.lit(NOT_JSON))
              .when(F.col("__first") != "{", F.lit(NOT_OBJECT))
              .when(uid.isNull(), F.lit(MISSING_USER_ID))
              .when(F.schema_of_variant(uid) != "STRING", F.lit(BAD_USER_ID))
              .when(cat.isNull(), F.lit(MISSING_CATEGORY))
              .when(~F.schema_of_variant(cat).isin("STRING", "VOID"), F.lit(BAD_CATEGORY)))
    valid = F.col("reason").isNull()
    return (staged.withColumn("reason", reason)
            .withColumn("user_id", F.when(valid, F.variant_get(uid, "$", "string")))
            .withColumn("category", F.when(valid, F.variant_get(cat, "$", "string")))
            .drop("__v", "__alone", "__first", "__uid", "__cat"))
