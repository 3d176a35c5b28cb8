"""Parse landed raw feed documents into event records.

A document body is a JSON array (one line or pretty-printed) or, failing
that, JSON Lines. Parsing uses Spark's VARIANT type (``try_parse_json``), so
it runs in the JVM per row and never raises on malformed input. Two things that
type doesn't give are added here: text after the value makes it invalid, and numbers
keep their digits as written.

One output row per element: array elements by position, or non-blank lines
by their position among the non-blank lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ("spaceid", "occupancystate", "eventtime")

REASON_NOT_OBJECT = "not_object"
REASON_MISSING = "missing_field"
REASON_WRONG_TYPE = "wrong_type"
REASON_INVALID = "invalid_document"


#: Marks a text that stood in the document as a number; a private-use character.
NUMBER = "\ue000"
#: The next bare number and all before it, strings as a whole. Matches follow each other;
#: they end early only in texts that aren't JSON.
_NUMBER = (r'''(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'''
           r'''(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![\w.+-]|\s*+:)''')


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the last of equal keys of a JSON object count. Without this setting of the
    session, Spark takes such objects for invalid."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(text: Column) -> Column:
    """``text`` as one JSON value, or NULL if it is anything else. Numbers become
    texts that begin with ``NUMBER``, since a parsed number forgets its own form."""
    marked = F.regexp_replace(text, _NUMBER, f'$1"{NUMBER}$2"')
    # Inside an object, anything after the value breaks the object or adds a key.
    whole = F.when(~text.contains(NUMBER), F.try_parse_json(F.concat(F.lit(f'{{"{NUMBER}":'), marked, F.lit(f',"{NUMBER}{NUMBER}":1}}'))))
    fields = F.try_variant_get(whole, "$", "map<string,variant>")
    return _once(fields, lambda m: F.when((F.size(m) == 2) & F.map_contains_key(m, NUMBER * 2), m[NUMBER]))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def document_elements(docs: DataFrame) -> DataFrame:
    """Split documents into elements.

    Input columns: ``file_name``, ``body``, and any others (carried along).
    Output adds ``element_index`` (int, NULL for an invalid document),
    ``element`` (variant) and ``doc_state``: ``ok`` for an element,
    ``invalid`` for a body that is neither a JSON array nor JSON Lines.
    Empty or blank bodies and ``[]`` give no rows.
    """
    allow_repeated_keys(docs.sparkSession)
    as_array = F.try_variant_get(strict_json(F.col("body")), "$", "array<variant>")
    lines = F.filter(F.split(F.col("body"), r"\r?\n"), lambda s: s.rlike(r"\S"))
    parsed_lines = _once(F.transform(lines, strict_json), lambda p: F.when(F.forall(p, lambda v: v.isNotNull()), p))
    blank = F.coalesce(~F.col("body").rlike(r"\S"), F.lit(True))
    elements = (F.when(blank, F.array().cast("array<variant>"))
                .otherwise(F.coalesce(as_array, parsed_lines)))
    staged = docs.withColumn("__elements", elements)
    good = (staged.where(F.col("__elements").isNotNull())
            .select("*", F.posexplode("__elements").alias("element_index", "element"))
            .withColumn("element_index", F.col("element_index").cast("int"))
            .withColumn("doc_state", F.lit("ok")))
    bad = (staged.where(F.col("__elements").isNull())
           .withColumn("element_index", F.lit(None).cast("int"))
           .withColumn("element", F.lit(None).cast("variant"))
           .withColumn("doc_state", F.lit("invalid")))
    return good.unionByName(bad).drop("__elements")


def field_text(element: Column, name: str) -> Column:
    """A field as text: strings as is, numbers as their JSON text, missing or
    null as NULL."""
    value = F.try_variant_get(element, f"$.{name}", "variant")
    return _once(F.try_variant_get(value, "$", "string"), lambda t: F.when(
        t.contains(NUMBER), F.regexp_replace(t, f'"{NUMBER}([^"]*)"|^{NUMBER}', "$1")).otherwise(t))


def scan_documents(docs: DataFrame) -> DataFrame:
    """Event rows of the documents: ``file_name, element_index`` and the three
    feed fields as text, one row per object element. Other columns of
    ``docs`` (such as ``landed_at``) are kept."""
    el = document_elements(docs).where(F.col("doc_state") == "ok").where(_is_object(F.col("element")))
    extra = [c for c in docs.columns if c not in ("file_name", "body")]
    return el.select("file_name", "element_index", *[field_text(F.col("element"), f).alias(f) for f in FIELDS], *extra)


def validate_documents(docs: DataFrame) -> DataFrame:
    """Every element checked against the strict event schema.

    Adds ``status`` (``good``/``rejected``) and ``reason`` (NULL when good):
    ``not_object``; else ``missing_field`` if a field is absent or null; else
    ``wrong_type`` if a field is not a JSON string. A body that is neither a
    JSON array nor JSON Lines gives one ``invalid_document`` row.
    """
    el = document_elements(docs)
    e = F.col("element")
    vals = {f: F.try_variant_get(e, f"$.{f}", "variant") for f in FIELDS}
    missing = None
    wrong = None
    for v in vals.values():
        m = v.isNull() | F.is_variant_null(v)
        w = ~F.coalesce((F.schema_of_variant(v) == F.lit("STRING"))
                        & ~F.try_variant_get(v, "$", "string").startswith(NUMBER), F.lit(False))
        missing = m if missing is None else (missing | m)
        wrong = w if wrong is None else (wrong | w)
    reason = (F.when(F.col("doc_state") == "invalid", F.lit(REASON_INVALID))
              .when(~_is_object(e), F.lit(REASON_NOT_OBJECT))
              .when(missing, F.lit(REASON_MISSING))
              .when(wrong, F.lit(REASON_WRONG_TYPE)))
    extra = [c for c in docs.columns if c not in ("file_name", "body")]
    return el.select(
        "file_name", "element_index",
        *[field_text(e, f).alias(f) for f in FIELDS],
        F.when(reason.isNull(), F.lit("good")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"), *extra)
