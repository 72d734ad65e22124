"""JSON tests as JVM expressions over text columns.

Spark's parser rejects duplicate keys, and NaN, Infinity and single quotes if told so, but
accepts trailing text after the first value. Wrapping the text both as an array element and
as an object value, and requiring both to parse, accepts exactly the texts that hold
one JSON value with optional surrounding white space.

Numbers and strings may have any length. The parser has no setting for keys of over 50,000
characters, so their digests are read in their place. Texts that nest deeper than 1,000 levels
count as not readable, as more would overflow the stack of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from confsift.functions import text as T


PARSER = {"maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1),
          "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


LONGEST_KEY = 50_000
LONG_KEY = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))++"(?=[ \t\r\n]*:)'


def with_short_keys(c: Column) -> Column:
    """The text with a digest for each key that is too long for the parser. Texts without one stay as they are."""
    keys = F.regexp_extract_all(c, F.lit(LONG_KEY), F.lit(0))
    short = F.transform(keys, lambda k: F.when(F.length(k) > LONGEST_KEY, F.concat(F.lit('"'), F.sha2(k, 256), F.lit('"'))).otherwise(k))
    gaps = F.split(c, F.lit(LONG_KEY), F.lit(-1))
    spelled = F.array_join(F.zip_with(gaps, short, lambda gap, k: F.concat(gap, F.coalesce(k, F.lit("")))), "")
    return F.when(F.length(c) > LONGEST_KEY, spelled).otherwise(c)


def variant(c: Column) -> Column:
    """The first JSON value of a text as a variant; NULL if there is none."""
    return F.from_json(with_short_keys(c), "variant", PARSER)


def is_json(c: Column) -> Column:
    """True when the text is exactly one JSON value; false for NULL."""
    as_elem = variant(F.concat(F.lit("["), c, F.lit("]")))
    as_value = variant(F.concat(F.lit('{"k":'), c, F.lit("}")))
    return F.coalesce(as_elem.isNotNull() & as_value.isNotNull(), F.lit(False))


def parse(c: Column) -> Column:
    """The variant of a text that passed ``is_json``; NULL otherwise."""
    return F.when(is_json(c), variant(c))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def is_nonempty_object(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return F.coalesce(s.startswith("OBJECT<") & (s != F.lit("OBJECT<>")), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The value under a top-level key as a variant; SQL NULL when the key is missing
    or the value is not an object. A JSON null stays a variant null."""
    return F.try_variant_get(v, F.lit(f"$['{key}']"), "variant")


def has_field(v: Column, key: str) -> Column:
    return is_object(v) & field(v, key).isNotNull()


def string_field(v: Column, key: str) -> Column:
    """The value under a key when it is a JSON string, else NULL."""
    f = field(v, key)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, F.lit("$"), "string"))


# Statuses of the record checks, in the order they are tested.
RECORD_KEYS = ("component_id", "config_example", "config_row_example")


def parsed_line(line: Column) -> Column:
    """struct(ok, v): whether the line is exactly one JSON value, and its variant.

    Inside higher-order functions expressions are evaluated without common
    subexpression elimination, so a line is parsed once into this struct and the
    checks read its fields."""
    return F.struct(is_json(line).alias("ok"), variant(line).alias("v"))


def status_of(parsed: Column) -> Column:
    """First failing record check of a ``parsed_line`` struct, or ``ok``."""
    v = parsed["v"]
    has_keys = is_object(v)
    for k in RECORD_KEYS:
        has_keys = has_keys & field(v, k).isNotNull()
    return (F.when(~parsed["ok"], F.lit("invalid_json"))
            .when(~has_keys, F.lit("missing_fields"))
            .when(~T.has_text(string_field(v, "component_id")), F.lit("bad_component_id"))
            .when(~is_nonempty_object(field(v, "config_example")), F.lit("bad_config_example"))
            .otherwise(F.lit("ok")))


def record_status(line: Column) -> Column:
    """First failing check of one stripped record line, or ``ok``."""
    return status_of(parsed_line(line))
