"""Words in the string values of JSON texts: which there are, and giving some of them neutral names."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.functions import jsontree as J

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
ASCII_WORD = re.compile("[A-Za-z0-9]+")  # the same words, found faster
TEXTS_EACH = 500                         # texts that a worker holds as Python objects
PLACEHOLDERS = (J.SECRET, J.REDACTED)
NEUTRAL = "Company"


def with_strings(v, change):
    """The value with ``change`` applied to each string value, in source order."""
    if isinstance(v, J.Obj):
        return J.Obj((k, with_strings(x, change)) for k, x in v)
    if isinstance(v, list):
        return [with_strings(x, change) for x in v]
    return change(v) if isinstance(v, str) and not isinstance(v, J.Num) else v


def without_secrets(v):
    return J.redact(J.mask_marked(v)[0])[0]


def values_only(pairs: list) -> list:
    """An object's values, for those who read neither its keys nor its numbers."""
    if len(dict(pairs)) != len(pairs):
        raise ValueError("duplicate key")
    return [v for _, v in pairs]


def words_of(text: str | None) -> set[str]:
    """The different words in a text's string values; none when it does not parse."""
    strings, todo = [], [J.parse(text, values_only, float)]
    while todo:
        v = todo.pop()
        if isinstance(v, str):
            strings.append(v)
        elif isinstance(v, list):
            todo += v
    joined = "\n".join(strings)
    return set(ASCII_WORD.findall(joined) if joined.isascii() else WORD.findall(J.writable(joined)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def string_words(text: pd.Series) -> pd.Series:
    return text.map(lambda t: sorted(words_of(t)))


def word_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (project_id, text), each word once for a stretch of texts, with the lowest and the highest project that uses it."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_EACH):
            rows, owners = batch.slice(start, TEXTS_EACH), {}
            for project, text in zip(rows["project_id"].to_pylist(), rows["text"].to_pylist()):
                alone = project, project
                for word in words_of(text):
                    first, last = owners.setdefault(word, alone)
                    if not first <= project <= last:
                        owners[word] = min(first, project), max(last, project)
            first, last = zip(*owners.values()) if owners else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (list(owners), first, last)], ["word", "first", "last"])


ANONYMOUS = T.StructType([T.StructField("config", T.StringType()), T.StructField("row", T.StringType()), T.StructField("n_words", T.IntegerType())])


@F.pandas_udf(ANONYMOUS)
def with_neutral_words(config: pd.Series, row: pd.Series, telling: pd.Series) -> pd.DataFrame:
    """A configuration and its row without secrets, and with the words in ``telling`` numbered by first appearance."""
    rows = []
    for config_text, row_text, words in zip(config, row, telling):
        words, names = set(words), {}

        def name(m) -> str:
            if m[0] not in words:
                return m[0]
            return names.setdefault(m[0], NEUTRAL + (str(len(names) + 1) if names else ""))

        def safe(text: str) -> str:
            return J.compact(with_strings(without_secrets(J.parse(text)), lambda s: s if s in PLACEHOLDERS else WORD.sub(name, s)))

        rows.append((safe(config_text), safe(row_text) if row_text else None, len(names)))
    return pd.DataFrame(rows, columns=ANONYMOUS.names)
