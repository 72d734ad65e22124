"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every function reads the warehouse tables it needs from ``data_dir`` (one Parquet
file or folder per table) and returns the job's result as a DataFrame. Jobs that
have outputs besides their result (files, quarantine tables, stream state) write them
under the session's work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsift.operators import discovery, example_checks, items, latest, schemas
from confsift.operators import attempts as _attempts
from confsift.operators import audits as _audits
from confsift.operators import examples as _examples
from confsift.operators import outputs as _outputs
from confsift.operators import payload as _payload
from confsift.operators import sanitize as _sanitize
from confsift.operators import selection as _selection
from confsift.operators import validate as _validate
from confsift.operators.anonymous import anonymous_items as anonymous_items_of
from confsift.operators.anonymous import telling_words
from confsift.session import ensure_checkpoint_dir, job_folder
from confsift.sources.plain_files import write_files
from confsift.sources.shared import shared_table
from confsift.functions.keys import with_component_ids
from confsift.policy import Policy
from confsift.sources.tables import load_tables


def _durable(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a result in the shared checkpoint folder, so that writing it and
    returning it do not compute it twice, and a lost executor does not recompute it."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint()


def _policy(t) -> Policy:
    return Policy.from_table(t.policy_lists)


def discover_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components worth sampling, in catalogue order."""
    t = load_tables(spark, data_dir)
    return discovery.discover_components(t.configurations, t.jobs, t.components, _policy(t))


def latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configuration's newest run and its number of runs."""
    return latest.latest_jobs(load_tables(spark, data_dir).jobs)


def split_component_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack and plain component id of every configuration."""
    cfg = with_component_ids(load_tables(spark, data_dir).configurations)
    return cfg.select("config_id", "stack_id", "component_id")


def enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations with their latest run, rows and catalogue data, flat."""
    t = load_tables(spark, data_dir)
    return items.enriched_items(t.configurations, t.jobs, t.config_rows, t.components)


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items a fetch may return, ranked newest first per component."""
    t = load_tables(spark, data_dir)
    return items.eligible_items(t.configurations, t.jobs, t.config_rows, _policy(t))


def policy_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which policy rule keeps or drops each working component on each stack."""
    t = load_tables(spark, data_dir)
    return discovery.policy_exclusions(t.configurations, t.jobs, _policy(t))


def ambiguous_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered ids listed more than once."""
    return discovery.ambiguous_components(discover_components(spark, data_dir))


# Fetch



def item_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters each eligible item adds to an indented payload array."""
    t = load_tables(spark, data_dir)
    return _payload.item_costs(t.configurations, t.jobs, t.config_rows, _policy(t))


def _items(t):
    return items.eligible_item_rows(t.configurations, t.jobs, t.config_rows, _policy(t))


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budgeted payload answering every fetch request."""
    t = load_tables(spark, data_dir)
    return _payload.fetch_payloads(t.fetch_requests, _items(t), t.configurations, t.config_rows)


def fetch_all_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budgeted payload of every discovered component, in one pass."""
    t = load_tables(spark, data_dir)
    ids = discovery.discover_components(t.configurations, t.jobs, t.components, _policy(t))
    return _payload.fetch_all_payloads(ids, _items(t), t.configurations, t.config_rows)


def payload_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: eligible items and how many fit the budget."""
    t = load_tables(spark, data_dir)
    return _payload.payload_budget_report(_items(t), t.configurations, t.config_rows)


def requested_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the matching, non-skipped items before the budget."""
    t = load_tables(spark, data_dir)
    return _payload.requested_items(t.fetch_requests, _payload.ranked_items(t.configurations, t.jobs, t.config_rows, _policy(t)))


# Checking and choosing documents

def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checker's verdict on every candidate document."""
    return _validate.validate_documents(load_tables(spark, data_dir).attempts)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered record lines the checker examines."""
    return _validate.document_lines(load_tables(spark, data_dir).attempts).select("doc_id", "line_no", "line")


def line_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record line's own status."""
    return _validate.line_checks(load_tables(spark, data_dir).attempts)


def component_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated records that name another component."""
    return _validate.component_id_mismatches(load_tables(spark, data_dir).attempts)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated record lines with unmasked values under '#' keys."""
    return _validate.leaked_secrets(load_tables(spark, data_dir).attempts)


def choose_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept attempt per run and component; its text is written as one JSONL file
    per run and component under the work folder, replacing an earlier file."""
    t = load_tables(spark, data_dir)
    chosen = _durable(spark, _attempts.choose_attempts(t.attempts, with_text=True))
    out = job_folder(spark, "chosen_attempts", t.path("attempts"))
    files = chosen.select(
        F.concat(F.col("run_id"), F.lit("/"), _examples.output_file_name(F.col("component_id"))).alias("file_name"),
        F.col("text").alias("body"))
    write_files(files, out)
    return chosen.drop("text")


def attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: components valid at the first try, on a retry, or never."""
    return _attempts.attempt_outcomes(_attempts.choose_attempts(load_tables(spark, data_dir).attempts))


def run_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of the components each run produced, from the chosen attempts; written
    under the work folder per run."""
    t = load_tables(spark, data_dir)
    chosen = _attempts.choose_attempts(t.attempts, with_text=True)
    bodies = chosen.select("run_id", "component_id", F.coalesce("text", F.lit("")).alias("body"))
    pages = _durable(spark, _examples.render_pages(bodies, ["run_id"]))
    write_files(pages.select(
        F.concat(F.col("run_id"), F.lit("/"), F.col("component_id"), F.lit(".md")).alias("file_name"),
        F.col("markdown").alias("body")), job_folder(spark, "run_pages", t.path("attempts")))
    return pages


# Example files


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records read back from the example files."""
    return _examples.read_examples(load_tables(spark, data_dir).example_files)


def has_row_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each example file has a non-empty row example."""
    return _examples.has_row_examples(load_tables(spark, data_dir).example_files)


def render_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documentation pages of the example files, each written as <component_id>.md
    under the work folder, replacing only that component's page."""
    t = load_tables(spark, data_dir)
    pages = _durable(spark, _examples.render_example_pages(t.example_files))
    write_files(pages.select(F.concat(F.col("component_id"), F.lit(".md")).alias("file_name"), F.col("markdown").alias("body")),
                job_folder(spark, "pages", t.path("example_files")))
    return pages


def example_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Done-marker, verdict and record counts of every file in the output folder."""
    return _examples.example_file_audit(load_tables(spark, data_dir).example_files)


def unchecked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the renderer reads but the checker skips."""
    return _examples.unchecked_records(load_tables(spark, data_dir).example_files)


def example_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each component's real configurations its example file represents."""
    t = load_tables(spark, data_dir)
    return example_checks.example_coverage(t.example_files, t.configurations, t.jobs, _policy(t))


def hidden_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in configurations found by what they look like, also under harmless keys."""
    t = load_tables(spark, data_dir)
    return _audits.hidden_secrets(t.configurations, t.config_rows)


def component_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings each component has in working configurations, with their types."""
    t = load_tables(spark, data_dir)
    return schemas.component_schemas(t.configurations, t.jobs, t.config_rows, _policy(t))


def invented_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings in generated records that no working configuration of the component has."""
    known = _durable(spark, component_schemas(spark, data_dir))
    return schemas.invented_settings(load_tables(spark, data_dir).attempts, known)


def traceable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts in generated records that could reveal the one customer project that has them."""
    t = load_tables(spark, data_dir)
    return example_checks.traceable_values(t.attempts, t.configurations, t.config_rows)


def resume_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered components still without an output file."""
    t = load_tables(spark, data_dir)
    return _outputs.resume_worklist(discover_components(spark, data_dir), t.example_files)


def stale_example_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in the output folder that no discovered component owns."""
    t = load_tables(spark, data_dir)
    return _outputs.stale_example_files(discover_components(spark, data_dir), t.example_files)


# Data quality and coverage


def regressed_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations that once worked but whose latest run did not."""
    t = load_tables(spark, data_dir)
    return _audits.regressed_configurations(t.configurations, t.jobs)


def never_run_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations without any run."""
    t = load_tables(spark, data_dir)
    return _audits.never_run_configurations(t.configurations, t.jobs)


def job_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations per component by the status of their latest run."""
    t = load_tables(spark, data_dir)
    return _audits.job_status_summary(t.configurations, t.jobs)


def uncatalogued_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component keys used by configurations but missing from the catalogue."""
    t = load_tables(spark, data_dir)
    return _audits.uncatalogued_components(t.configurations, t.components)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and child rows of configurations that do not exist."""
    t = load_tables(spark, data_dir)
    return _audits.orphan_references(t.configurations, t.jobs, t.config_rows)


def malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations and child rows whose JSON does not parse; the rows with their
    text are written to a quarantine table under the work folder."""
    t = load_tables(spark, data_dir)
    quarantine = job_folder(spark, "quarantine", t.path("configurations"), t.path("config_rows"))
    (_audits.malformed_texts(t.configurations, t.config_rows)
     .write.mode("overwrite").partitionBy("source").parquet(quarantine))
    return _audits.malformed_json(t.configurations, t.config_rows)


def job_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job ids loaded more than once."""
    return _audits.job_duplicates(load_tables(spark, data_dir).jobs)


def component_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: configurations, runs, successes, eligible ones and items."""
    t = load_tables(spark, data_dir)
    return _audits.component_coverage(t.configurations, t.jobs, t.config_rows, _policy(t))


def stack_component_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations and working ones per stack and component."""
    t = load_tables(spark, data_dir)
    return _audits.stack_component_matrix(t.configurations, t.jobs)


def config_row_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows per configuration, summarised per component."""
    t = load_tables(spark, data_dir)
    return _audits.config_row_fanout(t.configurations, t.config_rows)


def processor_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations and steps per processor component."""
    t = load_tables(spark, data_dir)
    return _audits.processor_usage(t.configurations, t.config_rows)


def secret_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: eligible configurations carrying secrets before masking."""
    t = load_tables(spark, data_dir)
    eligible = items.eligible_configurations(t.configurations, t.jobs, _policy(t))
    return _audits.secret_exposure_audit(eligible, t.config_rows)


# Selecting samples


def _candidates(t):
    return _selection.candidates(t.configurations, t.jobs, t.config_rows, _policy(t))


def drop_duplicate_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible items left after dropping JSON-equal copies (the newest stays)."""
    t = load_tables(spark, data_dir)
    parsed = _selection.parsed_items(_selection.items_with_texts(t.configurations, t.jobs, t.config_rows,
                                                                 _policy(t)))
    kept = (_selection.drop_duplicates(_selection.with_profile(parsed))
            .select("component_id", "config_id", "row_id", "n_copies"))
    ranks = _payload.ranked_items(t.configurations, t.jobs, t.config_rows, _policy(t)).select(
        "config_id", "row_id", "item_rank")
    return (kept.join(ranks, [kept["config_id"] == ranks["config_id"], kept["row_id"].eqNullSafe(ranks["row_id"])])
            .select("component_id", kept["config_id"], kept["row_id"], "item_rank", "n_copies"))


def drop_purposeless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible items whose configuration has some content."""
    t = load_tables(spark, data_dir)
    parsed = _selection.parsed_items(_selection.items_with_texts(t.configurations, t.jobs, t.config_rows,
                                                                 _policy(t)))
    return (_selection.drop_purposeless(_selection.with_profile(parsed))
            .select("component_id", "config_id", "row_id"))


def drop_test_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible items whose configuration name does not mark a test."""
    t = load_tables(spark, data_dir)
    its = _selection.items_with_texts(t.configurations, t.jobs, t.config_rows, _policy(t))
    return _selection.drop_test_configs(its).select("component_id", "config_id", "row_id")


def shape_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations per component and set of leaf paths."""
    t = load_tables(spark, data_dir)
    return _selection.shape_support(_selection.distinct_object_configs(t.configurations, t.jobs, _policy(t)))


def top_key_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used leaf paths per component."""
    t = load_tables(spark, data_dir)
    return _selection.top_key_paths(_selection.distinct_object_configs(t.configurations, t.jobs, _policy(t)))


def diverse_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates per component with shapes alternating."""
    t = load_tables(spark, data_dir)
    return (_selection.diverse_order(_candidates(t))
            .select("component_id", "diverse_rank", "config_id", "row_id", "support"))


def top_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most ten diverse, recent, non-duplicate, non-test samples per component."""
    t = load_tables(spark, data_dir)
    return _selection.top_samples(_candidates(t)).select("component_id", "sample_no", "config_id", "row_id")


def covering_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most ten samples per component that together show as many of its settings as possible."""
    from confsift.operators import covering
    t = load_tables(spark, data_dir)
    return covering.covering_samples(_candidates(t), t.configurations, t.config_rows)


def top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Further unused samples for requests that already used some."""
    t = load_tables(spark, data_dir)
    return _selection.top_up(t.fetch_requests, _selection.diverse_order(_candidates(t)))


def _build_samples(t, targets):
    from confsift.operators import samples
    return samples.build_samples(targets, t.configurations, t.jobs, t.config_rows, _policy(t))


def build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples of every discovered component, topped up by further fetches."""
    return _build_samples(load_tables(spark, data_dir), discover_components(spark, data_dir))[0]


def stale_pending_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components that stay pending after a build, and why."""
    from confsift.operators import samples
    t = load_tables(spark, data_dir)
    pending = _durable(spark, resume_worklist(spark, data_dir))
    return samples.stale_pending_components(pending, *_build_samples(t, pending), t.attempts)


def example_build_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fetches each component takes until it has ten samples, with the configurations that
    scripts rolled out to many projects (rollout_configurations, rollout_jobs) beside the others."""
    from confsift.operators import samples
    t = load_tables(spark, data_dir)
    rolled_out = t.get("rollout_configurations").join(t.configurations.select("config_id"), "config_id", "left_anti")
    configurations, runs = t.configurations.unionByName(rolled_out), t.jobs.unionByName(t.get("rollout_jobs"))
    found = _durable(spark, discovery.discover_components(configurations, runs, t.components, _policy(t)))
    return samples.fetch_counts(found, *samples.build_samples(found, configurations, runs, t.config_rows, _policy(t)))


# Sanitising


def _eligible(t):
    return items.eligible_configurations(t.configurations, t.jobs, _policy(t))


def mask_marked_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible configurations with values of '#' keys masked."""
    return _sanitize.mask_marked_keys(_eligible(load_tables(spark, data_dir)))


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible configurations with repeated entities cut to one, processors kept."""
    return _sanitize.collapse_repeats(_eligible(load_tables(spark, data_dir)))


def redact_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible configurations with marked keys masked and other secrets redacted."""
    return _sanitize.redact_secrets(_eligible(load_tables(spark, data_dir)))


def anonymous_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible items without secrets and without words that only one customer project uses."""
    t = load_tables(spark, data_dir)
    telling = telling_words(t.configurations, t.config_rows)
    found = _selection.items_with_texts(t.configurations, t.jobs, t.config_rows, _policy(t))
    return anonymous_items_of(found.select("config_id", "row_id", "config_json", "config_row_json"), telling)


def _samples_with_texts(t):
    samples = _selection.top_samples(_candidates(t)).select("component_id", "sample_no", "config_id", "row_id")
    return _sanitize.with_sample_texts(shared_table(samples, "samples"), t.configurations, t.config_rows)


def _sanitized(t):
    return _sanitize.sanitize_configs(_samples_with_texts(t), telling_words(t.configurations, t.config_rows))


def generic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected samples with generic company, person and host names."""
    return _sanitize.generic_names(_samples_with_texts(load_tables(spark, data_dir)))


def sanitize_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sanitised configuration and row of every selected sample."""
    return _sanitized(load_tables(spark, data_dir))


def training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Few-shot JSONL records of the selected samples; one JSONL file per component is
    written under the work folder."""
    t = load_tables(spark, data_dir)
    recs = _durable(spark, _sanitize.training_records(_sanitized(t)))
    docs = _sanitize.documents(recs).select(_examples.output_file_name(F.col("component_id")).alias("file_name"),
                                            F.col("text").alias("body"))
    write_files(docs, job_folder(spark, "training_records", t.data_dir))
    return recs


# End to end


def build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate example sets and pages for every pending component. Outputs go to a
    folder under the work folder; the ``example_files`` table lists files an earlier
    run left in the output folder, which count as done."""
    from confsift.plans.build import build_examples as run
    t = load_tables(spark, data_dir)
    out = job_folder(spark, "examples", t.data_dir)
    return run(spark, t, _policy(t), out, existing_files=t.example_files)


# Streams


def latest_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run per configuration, kept current by a stream over jobs."""
    from confsift.streaming import jobs_stream as S
    t = load_tables(spark, data_dir)
    return S.latest_job_stream(spark, t.path("jobs"), job_folder(spark, "stream-latest-job", t.path("jobs")))


def discover_components_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discovery list, republished after every batch of runs."""
    from confsift.streaming import jobs_stream as S
    t = load_tables(spark, data_dir)
    folder = job_folder(spark, "stream-discover", t.path("jobs"), t.path("configurations"))
    return S.discover_components_stream(spark, t.path("jobs"), t.configurations, t.components, _policy(t), folder)


def hourly_job_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per component, hour and status, accepting rows up to a day late."""
    from confsift.streaming import jobs_stream as S
    t = load_tables(spark, data_dir)
    folder = job_folder(spark, "stream-hourly", t.path("jobs"), t.path("configurations"))
    return S.hourly_job_outcomes_stream(spark, t.path("jobs"), t.configurations, folder)


def validate_documents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checker verdicts appended as documents arrive."""
    from confsift.streaming import jobs_stream as S
    t = load_tables(spark, data_dir)
    return S.validate_documents_stream(spark, t.path("attempts"),
                                       job_folder(spark, "stream-validate", t.path("attempts")))


# Estimates


def approx_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct configuration shapes per component."""
    from confsift.operators import approx
    t = load_tables(spark, data_dir)
    return approx.approx_shape_counts(_selection.distinct_object_configs(t.configurations, t.jobs, _policy(t)))


def approx_item_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of item cost per component."""
    from confsift.operators import approx
    t = load_tables(spark, data_dir)
    its = items.eligible_item_rows(t.configurations, t.jobs, t.config_rows, _policy(t))
    costs = _payload.with_item_text(its, t.configurations, t.config_rows).select("component_id", "cost")
    return approx.approx_item_cost_quantiles(costs)


def approx_top_components_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated top twenty components by number of runs."""
    from confsift.operators import approx
    t = load_tables(spark, data_dir)
    return approx.approx_top_components_by_runs(t.configurations, t.jobs)


# Similarity


def similar_config_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of configurations with transitively similar key-path sets."""
    from confsift.operators import similarity
    t = load_tables(spark, data_dir)
    configs = _selection.distinct_object_configs(t.configurations, t.jobs, _policy(t))
    return similarity.similar_config_groups(spark, configs)


def near_duplicate_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of configurations of one component whose contents nearly coincide."""
    from confsift.functions.udfs import json_leaf_tokens
    from confsift.operators import similarity
    t = load_tables(spark, data_dir)
    configs = _selection.distinct_object_configs(t.configurations, t.jobs, _policy(t))
    from confsift.functions.udfs import spread
    toks = spread(configs).select("component_id", "config_id", json_leaf_tokens(F.col("config_json")).alias("tokens"))
    return similarity.near_duplicate_configs(toks)


# Snapshots


def _snapshot(t, name: str) -> DataFrame:
    """Write the flat CSV snapshot of the warehouse under the work folder and read it back as text."""
    from confsift.sources import snapshot
    path = job_folder(t.spark, name, t.data_dir) + "/records.csv"
    snapshot.write_snapshot(snapshot.snapshot_records(t.configurations, t.jobs, t.config_rows, t.components), path)
    return snapshot.read_snapshot(t.spark, path)


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configurations table rebuilt from a CSV snapshot of the warehouse."""
    from confsift.sources.snapshot import split_snapshot
    return split_snapshot(_snapshot(load_tables(spark, data_dir), "snapshot"))["configurations"]


def snapshot_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components worth sampling and their payloads, from a CSV snapshot and the policy alone."""
    from confsift.plans import from_snapshot
    t = load_tables(spark, data_dir)
    return from_snapshot.snapshot_payloads(_snapshot(t, "snapshot-payloads"), _policy(t))


def snapshot_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples of every component as training records, from a CSV snapshot and the policy alone. Example
    files and pages are written under the work folder."""
    from confsift.plans import from_snapshot
    t = load_tables(spark, data_dir)
    return from_snapshot.snapshot_examples(_snapshot(t, "snapshot-examples"), _policy(t), job_folder(spark, "snapshot-outputs", t.data_dir))


def payload_overflow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components whose newest item alone overflows the fetch budget."""
    t = load_tables(spark, data_dir)
    return _payload.payload_overflow_components(_items(t), t.configurations, t.config_rows)
