"""Example files: reading training records back and rendering documentation pages.

An example file is ``sample_data_<component_id>.jsonl``. The reader splits a body at
every line boundary, strips lines, and keeps lines that are one JSON object holding
``config_example``; fences and unreadable lines are skipped. Pages show each record's
examples as indented JSON, with a notice when any record carries a row example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsift.functions import jsonexpr as JX
from confsift.functions import text as T
from confsift.operators.validate import verdict

FILE_PATTERN = r"(?s)^sample_data_(.+)\.jsonl\z"

# Page wording and code fences of the documentation pages.
PAGE_INTRO = "Below are samples how {id} can be configured\n\n"
ROW_NOTICE = ("The component configuration always consists of a configuration and configuration row, "
              "you need to create both.\n\n")
EXAMPLE_TITLE = "Configuration Example {i}\n"
ROW_TITLE = "Configuration Row Example {i}\n"
OPEN_FENCE = "````\n"
CLOSE_FENCE = "\n```\n\n"


def file_component_id(file_name: Column) -> Column:
    """The component id of an example file name, NULL when the name is not one."""
    return F.when(file_name.rlike(FILE_PATTERN), F.regexp_extract(file_name, FILE_PATTERN, 1))


def output_file_name(component_id: Column) -> Column:
    return F.concat(F.lit("sample_data_"), component_id, F.lit(".jsonl"))


def readable_lines(body: Column) -> Column:
    """Lines the reader keeps: one JSON object holding ``config_example``."""
    return F.filter(T.reader_lines(body),
                    lambda l: JX.is_json(l) & JX.has_field(JX.variant(l), "config_example"))


def example_records(files: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Records of example bodies: keys..., component_id, ordinal, line and the parts the
    page needs. ``files`` holds ``component_id`` and ``body``."""
    from confsift.functions.udfs import record_parts, spread
    keys = keys or []
    lines = files.select(*keys, "component_id", F.posexplode(readable_lines(F.col("body"))).alias("pos", "line"))
    rec = (spread(lines).select(*keys, "component_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "line",
                   record_parts(F.col("line")).alias("p")))
    return rec.select(*keys, "component_id", "ordinal", "line", "p.*")


def named_example_files(example_files: DataFrame) -> DataFrame:
    """Files that mark a component as done, with that component's id."""
    return (example_files.withColumn("component_id", file_component_id(F.col("file_name")))
            .where(F.col("component_id").isNotNull()))


def read_examples(example_files: DataFrame) -> DataFrame:
    return (example_records(named_example_files(example_files))
            .select("component_id", "ordinal", "config_example", "config_row_example"))


def has_row_examples(example_files: DataFrame) -> DataFrame:
    files = named_example_files(example_files).select("component_id")
    flags = (example_records(named_example_files(example_files))
             .groupBy("component_id").agg(F.bool_or("row_truthy").alias("has_rows")))
    return (files.join(flags, "component_id", "left")
            .select("component_id", F.coalesce("has_rows", F.lit(False)).alias("has_rows")))


def record_block(ordinal: Column, example_pretty: Column, row_truthy: Column, row_pretty: Column) -> Column:
    """The Markdown of one record: its configuration block and, when the row example
    is truthy, the row block with the same number."""
    def block(title: str, body: Column) -> Column:
        return F.concat(F.replace(F.lit(title), F.lit("{i}"), ordinal.cast("string")), F.lit(OPEN_FENCE), body,
                        F.lit(CLOSE_FENCE))
    row = F.when(row_truthy, block(ROW_TITLE, row_pretty)).otherwise(F.lit(""))
    return F.concat(block(EXAMPLE_TITLE, example_pretty), row)


def render_pages(bodies: DataFrame, keys: list[str]) -> DataFrame:
    """One page per row of ``bodies`` (keys..., component_id, body): keys...,
    component_id, markdown, n_examples. Records are grouped per page only, so a group
    is at most one file's records."""
    recs = example_records(bodies, keys)
    per_page = (recs.groupBy(*keys, "component_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "ordinal", record_block(F.col("ordinal"), F.col("example_pretty"), F.col("row_truthy"),
                                    F.col("row_pretty")).alias("md")))).alias("blocks"),
        F.bool_or("row_truthy").alias("has_rows"),
        F.count(F.lit(1)).alias("n")))
    pages = bodies.select(*keys, "component_id").join(per_page, [*keys, "component_id"], "left")
    intro = F.replace(F.lit(PAGE_INTRO), F.lit("{id}"), F.col("component_id"))
    notice = F.when(F.coalesce("has_rows", F.lit(False)), F.lit(ROW_NOTICE)).otherwise(F.lit(""))
    body = F.coalesce(F.array_join(F.transform("blocks", lambda b: b["md"]), ""), F.lit(""))
    return pages.select(*keys, "component_id", F.concat(intro, notice, body).alias("markdown"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n_examples"))


def render_example_pages(example_files: DataFrame) -> DataFrame:
    return render_pages(named_example_files(example_files).select("component_id", "body"), [])


def example_file_audit(example_files: DataFrame) -> DataFrame:
    """Per file: its component (if the name marks one), the checker's verdict on the
    body, how many records a page would show and how many name another component."""
    cid = file_component_id(F.col("file_name"))
    v = verdict(F.col("body"))
    recs = readable_lines(F.col("body"))
    foreign = F.filter(recs, lambda l: F.coalesce(
        JX.string_field(JX.variant(l), "component_id") != cid, F.lit(False)))
    return example_files.select(
        "file_name", cid.alias("component_id"), v["status"].alias("status"), v["line_no"].alias("line_no"),
        F.when(cid.isNull(), F.lit(0)).otherwise(F.size(recs)).cast("int").alias("n_records"),
        F.when(cid.isNull(), F.lit(0)).otherwise(F.size(foreign)).cast("int").alias("n_foreign"))


def unchecked_records(example_files: DataFrame) -> DataFrame:
    """Records the renderer reads whose line holds a code fence, which the checker
    drops, so they were never validated."""
    files = named_example_files(example_files)
    return (files.select("component_id", F.posexplode(readable_lines(F.col("body"))).alias("pos", "line"))
            .where(F.col("line").contains(T.FENCE))
            .select("component_id", (F.col("pos") + 1).cast("int").alias("ordinal")))
