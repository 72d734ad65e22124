"""Strings that look like keys, tokens or generated passwords, judged by their characters alone."""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.functions import jsontree as J

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter texts say too little.
SHORTEST = 12
PIECE = re.compile(r"""[^\s/:@?&=,;.()"'<>|]{12,}""")
KIND = str.maketrans({**{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}, **{chr(c): "0" for c in range(48, 58)}})
PAIRS = re.compile("(?=[aA0][aA0])")
# A capital before a small letter starts a word and tells nothing.
CHANGES = re.compile("(?=aA|a0|0a|A0|0A)")

# Of the pairs of neighbours in random letters and digits, about 4 in 10 change their kind. In names
# in camel case with numbers, about 2 in 10 do.
SHARE = 0.25


def looks_random(text: str) -> bool:
    """Whether some piece of the text mixes small letters, capitals and digits as only chance does.

    Pieces in one case, such as hashes, UUIDs and most identifiers, never count."""
    for piece in PIECE.findall(text):
        kinds = piece.translate(KIND)
        if "a" in kinds and "A" in kinds and len(CHANGES.findall(kinds)) >= SHARE * max(len(PAIRS.findall(kinds)), SHORTEST - 4):
            return True
    return False


def secret_places(v) -> list[dict]:
    """Where a value holds strings that look random, as JSON Pointers, and whether a key above names them as secrets."""
    out, todo = [], [(v, "", False)]
    while todo:
        x, pointer, named = todo.pop()
        if isinstance(x, J.Obj):
            todo += [(below, f"{pointer}/{k.replace('~', '~0').replace('/', '~1')}", named or k.startswith("#") or J.secret_key(k))
                     for k, below in x]
        elif isinstance(x, list):
            todo += [(below, f"{pointer}/{i}", named) for i, below in enumerate(x)]
        elif isinstance(x, str) and not isinstance(x, J.Num) and len(x) >= SHORTEST and looks_random(x):
            out.append({"pointer": J.writable(pointer), "is_named": named})
    return out


PLACES = T.ArrayType(T.StructType([T.StructField("pointer", T.StringType()), T.StructField("is_named", T.BooleanType())]))


@F.pandas_udf(PLACES)
def random_strings(text: pd.Series) -> pd.Series:
    """``secret_places`` of each text; none when it does not parse."""
    def one(t):
        v = J.parse(t)
        return [] if v is J.MISSING else secret_places(v)
    return pd.Series([one(t) for t in text], dtype=object)
