"""The JSONL output checker, as column expressions over whole tables of documents.

A document is split on LF, lines are stripped, and empty lines and lines containing a
code fence are dropped. The remaining lines are numbered from 1 and checked in order;
the first failing line decides the verdict. Everything runs inside the row with
higher-order array functions, so checking needs no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsift.functions import jsonexpr as JX
from confsift.functions import text as T


def verdict(text: Column) -> Column:
    """struct(is_valid, status, line_no) of one document text (NULL counts as '')."""
    lines = T.checker_lines(text)
    parsed = F.transform(lines, JX.parsed_line)
    checks = F.transform(parsed, lambda p, i: F.struct((i + 1).alias("line_no"), JX.status_of(p).alias("status")))
    first = F.try_element_at(F.filter(checks, lambda c: c["status"] != F.lit("ok")), F.lit(1))
    status = (F.when(T.is_blank(text), F.lit("empty"))
              .when(F.size(lines) == 0, F.lit("no_lines"))
              .otherwise(F.coalesce(first["status"], F.lit("ok"))))
    line_no = F.when(status.isin("empty", "no_lines", "ok"), F.lit(None)).otherwise(first["line_no"])
    return F.struct((status == "ok").alias("is_valid"), status.alias("status"), line_no.cast("int").alias("line_no"))


def distinct_documents(attempts: DataFrame) -> DataFrame:
    """Candidate documents once each; rows sharing a doc id are copies."""
    return attempts.dropDuplicates(["doc_id"])


def validate_documents(attempts: DataFrame) -> DataFrame:
    v = verdict(F.col("text"))
    return distinct_documents(attempts).select("doc_id", v["is_valid"].alias("is_valid"),
                                               v["status"].alias("status"), v["line_no"].alias("line_no"))


def document_lines(attempts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per record line the checker examines: doc_id, line_no, line."""
    extra = extra or []
    return (distinct_documents(attempts)
            .select("doc_id", *extra, F.posexplode(T.checker_lines(F.col("text"))).alias("pos", "line"))
            .select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line", *extra))


def line_checks(attempts: DataFrame) -> DataFrame:
    """Every record line's own status, and whether its embedded id matches the
    component the document was generated for."""
    lines = document_lines(attempts, ["component_id"])
    embedded = JX.string_field(JX.parse(F.col("line")), "component_id")
    matches = F.when(F.col("component_id").isNull(), F.lit(None)).otherwise(
        F.coalesce(embedded == F.col("component_id"), F.lit(False)))
    return lines.select("doc_id", "line_no", JX.record_status(F.col("line")).alias("status"),
                        matches.alias("matches_doc"))


def component_id_mismatches(attempts: DataFrame) -> DataFrame:
    """Record lines (single JSON objects) whose embedded id is missing, not a string,
    or differs from the document's component."""
    lines = document_lines(attempts.where(F.col("component_id").isNotNull()), ["component_id"])
    v = JX.parse(F.col("line"))
    embedded = JX.string_field(v, "component_id")
    return (lines.where(JX.is_object(v) & ~F.coalesce(embedded == F.col("component_id"), F.lit(False)))
            .select("doc_id", "line_no", "component_id", embedded.alias("embedded_id")))


def leaked_secrets(attempts: DataFrame) -> DataFrame:
    """Record lines that still hold values under '#' keys that are not "<secret>"."""
    from confsift.functions.udfs import record_parts, spread
    lines = document_lines(attempts)
    objects = spread(lines.where(JX.is_object(JX.parse(F.col("line")))))
    return (objects.select("doc_id", "line_no", record_parts(F.col("line"))["n_unmasked"].alias("n_unmasked"))
            .where(F.col("n_unmasked") > 0))
