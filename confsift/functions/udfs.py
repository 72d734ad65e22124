"""Arrow-batched UDFs over the JSON helper.

Each UDF takes whole pandas Series per Arrow batch. The helper module is pickled by
value, so executors need nothing installed beyond PySpark, pandas and PyArrow.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.functions import jsonexpr as JX
from confsift.functions import jsontree as J
from confsift.functions.randomness import looks_random
from confsift.functions.telling import with_strings

cloudpickle.register_pickle_by_value(J)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spread(df):
    """Even out the rows before a Python step.

    Adaptive execution then picks the number of tasks by bytes: at least one for each core as
    long as each has a megabyte, and more as the data grows."""
    return df.hint("rebalance")


def _each(fn, *series):
    return [fn(*args) for args in zip(*series)]


@F.pandas_udf(T.BooleanType())
def _parses(text: pd.Series) -> pd.Series:
    return text.map(lambda t: J.parse(t) is not J.MISSING).astype(bool)


def is_json_text(text):
    """True when the text is exactly one JSON value of any size. Spark's own parser refuses very
    long keys and deep nesting, so the few texts that it rejects get a second look."""
    accepted = JX.is_json(text)
    return accepted | _parses(F.when(~accepted, text))


@F.pandas_udf(T.StringType())
def fetch_item_text(config_json: pd.Series, config_row_json: pd.Series, job_start_at: pd.Series) -> pd.Series:
    """One fetch item printed alone; NULL when either JSON text does not parse."""
    return pd.Series(_each(J.item_text, config_json, config_row_json, job_start_at), dtype=object)


_PROFILE = T.StructType([
    T.StructField("is_object", T.BooleanType()),
    T.StructField("n_keys", T.IntegerType()),
    T.StructField("has_content", T.BooleanType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
])


@F.pandas_udf(_PROFILE)
def config_profile(text: pd.Series) -> pd.DataFrame:
    """Shape facts of a configuration: object or not, key count, whether some scalar
    leaf carries content, and the sorted distinct leaf paths (objects only)."""
    rows = []
    for t in text:
        v = J.parse(t)
        if v is J.MISSING:
            rows.append((None, None, None, None))
            continue
        is_obj = isinstance(v, J.Obj)
        rows.append((is_obj, len(v) if is_obj else None, J.has_content(v),
                     sorted(J.leaf_paths(v)) if is_obj else None))
    return pd.DataFrame(rows, columns=["is_object", "n_keys", "has_content", "paths"])


_ITEM_PROFILE = T.StructType(_PROFILE.fields + [
    T.StructField("row_has_content", T.BooleanType()),
    T.StructField("fingerprint", T.StringType()),
])


@F.pandas_udf(_ITEM_PROFILE)
def item_profile(config_json: pd.Series, config_row_json: pd.Series) -> pd.DataFrame:
    """One parse per item: the configuration's profile (see ``config_profile``),
    whether the row (a NULL or empty row is {}) holds content, and the item's
    JSON-equality fingerprint. All NULL when either text does not parse."""
    rows = []
    for c, r in zip(config_json, config_row_json):
        cv = J.parse(c)
        rv = J.Obj() if r is None or r == "" else J.parse(r)
        if cv is J.MISSING or rv is J.MISSING:
            rows.append((None,) * 6)
            continue
        is_obj = isinstance(cv, J.Obj)
        rows.append((is_obj, len(cv) if is_obj else None, J.has_content(cv),
                     sorted(J.leaf_paths(cv)) if is_obj else None, J.has_content(rv), J.fingerprint(cv, rv)))
    return pd.DataFrame(rows, columns=[f.name for f in _ITEM_PROFILE.fields])


# Spark moves a filter on the profile below the step that makes it, and would then make every profile twice.
item_profile = item_profile.asNondeterministic()


@F.pandas_udf(T.ArrayType(T.StringType()))
def json_leaf_tokens(text: pd.Series) -> pd.Series:
    def one(t):
        v = J.parse(t)
        return None if v is J.MISSING else sorted(J.leaf_tokens(v))
    return pd.Series(_each(one, text), dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def key_paths(text: pd.Series) -> pd.Series:
    """The sorted digests of a value's key paths; NULL when the text does not parse."""
    def one(t):
        v = J.parse(t)
        return None if v is J.MISSING else sorted(J.key_paths(v))
    return pd.Series(_each(one, text), dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def string_values(text: pd.Series) -> pd.Series:
    """Every string value in the text; NULL when it does not parse."""
    def one(t):
        v = J.parse(t)
        return None if v is J.MISSING else J.string_values(v)
    return pd.Series(_each(one, text), dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def example_strings(line: pd.Series) -> pd.Series:
    """Every string value in the two examples of a record; NULL when the line is not one object."""
    def one(t):
        v = J.parse(t)
        if not isinstance(v, J.Obj):
            return None
        return J.string_values([x for k, x in v if k in ("config_example", "config_row_example")])
    return pd.Series(_each(one, line), dtype=object)


_REWRITE = T.StructType([T.StructField("json", T.StringType()), T.StructField("n", T.IntegerType())])


@F.pandas_udf(_REWRITE)
def mask_json(text: pd.Series) -> pd.DataFrame:
    rows = []
    for t in text:
        v = J.parse(t)
        if v is J.MISSING:
            rows.append((None, None))
        else:
            m, n = J.mask_marked(v)
            rows.append((J.compact(m), n))
    return pd.DataFrame(rows, columns=["json", "n"])


@F.pandas_udf(_REWRITE)
def redact_json(text: pd.Series) -> pd.DataFrame:
    """Mask marked keys, then redact plainly named secrets and secret-looking values;
    ``n`` counts the redactions."""
    rows = []
    for t in text:
        v = J.parse(t)
        if v is J.MISSING:
            rows.append((None, None))
        else:
            r, n = J.redact(J.mask_marked(v)[0])
            rows.append((J.compact(r), n))
    return pd.DataFrame(rows, columns=["json", "n"])


@F.pandas_udf(T.StringType())
def collapse_json(text: pd.Series) -> pd.Series:
    def one(t):
        v = J.parse(t)
        return None if v is J.MISSING else J.compact(J.collapse(v))
    return pd.Series(_each(one, text), dtype=object)


@F.pandas_udf(T.StringType())
def generic_names_json(text: pd.Series) -> pd.Series:
    def one(t):
        v = J.parse(t)
        return None if v is J.MISSING else J.compact(J.generic_names(v))
    return pd.Series(_each(one, text), dtype=object)


@F.pandas_udf(T.StringType())
def sanitize_json(text: pd.Series) -> pd.Series:
    """Masked, redacted (also strings that look like secrets under harmless keys), generic and
    collapsed, printed compactly."""
    def one(t):
        v = J.parse(t)
        return None if v is J.MISSING else J.compact(J.sanitize(with_strings(v, lambda s: J.REDACTED if looks_random(s) else s)))
    return pd.Series(_each(one, text), dtype=object)


_FLAGS = T.StructType([T.StructField("marked", T.BooleanType()), T.StructField("plain", T.BooleanType()),
                       T.StructField("url", T.BooleanType())])


@F.pandas_udf(_FLAGS)
def secret_flags(text: pd.Series) -> pd.DataFrame:
    rows = []
    for t in text:
        v = J.parse(t)
        rows.append((None, None, None) if v is J.MISSING else J.secret_flags(v))
    return pd.DataFrame(rows, columns=["marked", "plain", "url"])


_RECORD = T.StructType([
    T.StructField("config_example", T.StringType()),
    T.StructField("config_row_example", T.StringType()),
    T.StructField("row_truthy", T.BooleanType()),
    T.StructField("example_pretty", T.StringType()),
    T.StructField("row_pretty", T.StringType()),
    T.StructField("n_unmasked", T.IntegerType()),
])


@F.pandas_udf(_RECORD)
def record_parts(line: pd.Series) -> pd.DataFrame:
    """Parts of one JSONL training record (an object): its examples printed compactly
    and indented, whether the row example is truthy, and how many values under '#'
    keys of the examples are not masked."""
    rows = []
    for t in line:
        v = J.parse(t)
        if not isinstance(v, J.Obj):
            rows.append((None, None, None, None, None, None))
            continue
        d = dict(v)
        ex = d.get("config_example", J.MISSING)
        row = d.get("config_row_example", J.MISSING)
        unmasked = sum(J.unmasked_marked(x) for x in (ex, row) if x is not J.MISSING)
        rows.append((None if ex is J.MISSING else J.compact(ex),
                     None if row is J.MISSING else J.compact(row),
                     J.truthy(row),
                     None if ex is J.MISSING else J.pretty(ex),
                     J.pretty(row) if J.truthy(row) else None,
                     unmasked))
    return pd.DataFrame(rows, columns=[f.name for f in _RECORD.fields])
