"""The keys of a JSON text, and which types their values have."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.functions import jsontree as J

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The type with number i is bit i of a set of types.
TYPES = ["array", "boolean", "null", "number", "object", "string"]
PLACEHOLDERS = (J.SECRET, J.REDACTED)


def type_bit(v) -> int:
    """The bit of a value's type; none for what sanitising puts in the place of any value."""
    if isinstance(v, J.Obj):
        name = "object"
    elif isinstance(v, list):
        name = "array"
    elif isinstance(v, J.Num):
        name = "number"
    elif isinstance(v, str):
        name = "string"
    else:
        name = "null" if v is None else "boolean"
    return 1 << TYPES.index(name)


def key_facts(top, placeholders_count: bool = True) -> list[dict]:
    """One entry for each sequence of keys from the top down, and one without keys for the top itself:
    ``types`` of its values, ``item_types`` of what its arrays hold at any depth, how many objects have
    the key (``n_values``), and how many objects its values are or hold in arrays (``n_objects``).
    What lies below a key starting with '#' is left out."""
    facts, todo = {}, [((), top, False)]
    while todo:
        path, v, in_array = todo.pop()
        fact = facts.setdefault(path, {"path": [J.writable(k) for k in path], "types": 0, "item_types": 0, "n_values": 0, "n_objects": 0})
        if placeholders_count or v not in PLACEHOLDERS:
            fact["item_types" if in_array else "types"] |= type_bit(v)
        fact["n_values"] += not in_array
        if isinstance(v, J.Obj):
            fact["n_objects"] += 1
            if not (path and path[-1].startswith("#")):
                todo += [((*path, k), below, False) for k, below in v]
        elif isinstance(v, list):
            todo += [(path, item, True) for item in v]
    return list(facts.values())


FACTS = T.ArrayType(T.StructType([
    T.StructField("path", T.ArrayType(T.StringType())), T.StructField("types", T.IntegerType()),
    T.StructField("item_types", T.IntegerType()), T.StructField("n_values", T.LongType()), T.StructField("n_objects", T.LongType())]))


@F.pandas_udf(FACTS)
def object_keys(text: pd.Series) -> pd.Series:
    """``key_facts`` of a text that is one JSON object, else nothing."""
    def one(t):
        v = J.parse(t)
        return key_facts(v) if isinstance(v, J.Obj) else []
    return pd.Series([one(t) for t in text], dtype=object)


@F.pandas_udf(FACTS)
def example_keys(line: pd.Series, example: pd.Series) -> pd.Series:
    """``key_facts`` of the object under the key ``example`` of a record, else nothing."""
    def one(t, name):
        record = J.parse(t)
        v = dict(record).get(name) if isinstance(record, J.Obj) else None
        return key_facts(v, placeholders_count=False) if isinstance(v, J.Obj) else []
    return pd.Series([one(*pair) for pair in zip(line, example)], dtype=object)


def type_names(bits):
    """The sorted names of a set of types."""
    return F.array_compact(F.array(*[F.when(bits.bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, name in enumerate(TYPES)]))
