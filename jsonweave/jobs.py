"""Jobs over a folder of landing tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds ``index_pages``, ``entity_fetches``, ``chain_fetches`` and
``type_fetches`` as Parquet. Jobs that must persist a table write it below the session's
shared folder (``spark.checkpoint.dir``) unless an output path is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonweave import daily
from jsonweave.operators.joins import bounded_broadcast
from jsonweave.plans import analytics as an
from jsonweave.plans import archetypes as ar
from jsonweave.plans import crawl as cr
from jsonweave.plans import documents as docs
from jsonweave.plans import estimates as es
from jsonweave.plans import lineage as li
from jsonweave.plans import matchups as mu
from jsonweave.plans import questions as q
from jsonweave.plans import relational as re
from jsonweave.plans import snapshot as snap
from jsonweave.plans import types as ty
from jsonweave.session import materialize, scratch_path, share_package
from jsonweave.sources import archive, inferred, landing
from jsonweave.sources.steps import saved


def published(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` below ``path``, where each run gets a folder of its own, and reads it back."""
    return saved(df, f"{path}/{uuid.uuid4().hex}")


# Shared inputs -------------------------------------------------------------------------

def current(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Current bodies of one kind: url, fetched_at, body."""
    return snap.current_bodies(landing.fetches(spark, base_dir, kind))


def entities(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Decoded current entity documents with the given columns (default: all)."""
    return snap.current_documents(
        landing.fetches(spark, base_dir, "entity"),
        lambda rows, carry: docs.decode_entities(rows, columns or None, carry))


STATS = ["hp", "attack", "defense", "special_attack", "special_defense", "speed"]
SLOTS = ["type_1", "type_2"]
# Members of a type whose urls are sent to all tasks.
MAX_MEMBERS = 1_000_000


def chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.current_documents(landing.fetches(spark, base_dir, "chain"), docs.decode_chains)


def type_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.decode_type_pages(current(spark, base_dir, "type"))


def types(spark: SparkSession, base_dir: str) -> DataFrame:
    return ty.type_documents(type_pages(spark, base_dir))


def members(spark: SparkSession, base_dir: str) -> DataFrame:
    return ty.type_members(type_pages(spark, base_dir))


# Snapshot and decoded tables -----------------------------------------------------------

def snapshot_current(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One row per (kind, url) of all fetch logs, latest usable fetch winning; written."""
    return published(snap.snapshot(landing.fetch_log(spark, base_dir)), out or scratch_path(spark, "snapshot_current"))


def upsert_snapshot(spark: SparkSession, earlier: str, batch: DataFrame, out: str) -> DataFrame:
    """Merges a batch of fetch rows (kind, url, fetched_at, status, body, error) into the
    snapshot at ``earlier``, and writes the result to the new folder ``out``."""
    return saved(snap.merge_snapshot(spark.read.parquet(earlier), batch), out)


def entity_documents(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Decoded current entity documents, one typed row per url; written, with bad bodies
    quarantined beside it."""
    out = out or scratch_path(spark, "entity_documents")
    fetched = landing.fetches(spark, base_dir, "entity").select(
        F.lit("entity").alias("kind"), "*"
    )
    published(quarantine_rows(fetched), f"{out}/quarantine")
    decoded = docs.decode_entities(current(spark, base_dir, "entity"), docs.ENTITY_COLUMNS[1:])
    return published(decoded, f"{out}/table")


def chain_documents(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One row per current chain body: id, root, children, first_child_children, species
    (nodes at all depths) and levels; written, with bad bodies quarantined beside it."""
    out = out or scratch_path(spark, "chain_documents")
    fetched = landing.fetches(spark, base_dir, "chain").select(F.lit("chain").alias("kind"), "*")
    published(quarantine_rows(fetched), f"{out}/quarantine")
    cur = current(spark, base_dir, "chain")
    return published(chain_table(cur), f"{out}/table")


def chain_table(cur: DataFrame) -> DataFrame:
    shape = (
        docs.chain_nodes(cur)
        .groupBy("url")
        .agg(F.count(F.lit(1)).cast("int").alias("species"),
             (F.max("level") + 1).cast("int").alias("levels"))
    )
    return docs.decode_chains(cur).join(shape, "url", "left").select(
        "url", "id", "root", "children", "first_child_children",
        F.coalesce("species", F.lit(0)).alias("species"),
        F.coalesce("levels", F.lit(0)).alias("levels"),
    )


def inferred_schema_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The type and use of every path in the current documents of each kind, found without a
    declared schema; a table with these columns is written for each kind, as ``out/<kind>``."""
    share_package(spark)
    out = out or scratch_path(spark, "inferred_schema_ingest")
    bodies = None
    for kind in landing.KINDS:
        rows = current(spark, base_dir, kind).select(F.lit(kind).alias("kind"), "url", "body")
        bodies = rows if bodies is None else bodies.unionByName(rows)
    bodies = materialize(bodies)
    paths = materialize(inferred.inferred_paths(bodies))
    found = paths.select("kind", "data_type", "keys").collect()  # a schema, which the driver needs to plan a table
    for kind in landing.KINDS:
        schema = inferred.schema_of([(r["data_type"], r["keys"]) for r in found if r["kind"] == kind])
        inferred.typed_documents(bodies.where(F.col("kind") == kind), schema).write.parquet(f"{out}/{kind}")
    return paths.select("kind", "path", "data_type", "documents")


def relational_dataset(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The crawled documents as nine linked tables, written below ``out``: rows of each, and how many
    of them name something that its table lacks."""
    out = out or scratch_path(spark, "relational_dataset")
    tables = re.relational_tables(
        entities(spark, base_dir, "name", "is_default", "base_experience", "height", "weight", "species_name", "species_url", "types", "moves"),
        docs.chain_nodes(current(spark, base_dir, "chain"), "url"), current(spark, base_dir, "type"))
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}")
    return re.reference_check({name: spark.read.parquet(f"{out}/{name}") for name in tables})


def type_documents(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One row per type name assembled from its member pages; written."""
    return published(types(spark, base_dir), out or scratch_path(spark, "type_documents"))


def type_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member links of every type: type_name, member_url, member_name, slot."""
    return members(spark, base_dir)


def quarantine_rows(fetched: DataFrame) -> DataFrame:
    """Distinct unusable fetch rows with a reason, bodies left out."""
    rows = snap.with_usable(fetched).where(~F.col("usable"))
    reason = F.when(F.col("status").isNull() | (F.col("status") != 200), "http_error").otherwise(
        "bad_body"
    )
    return (
        rows.select(
            "kind", "url", "fetched_at", "status", "error",
            F.sha2(F.coalesce("body", F.lit("")), 256).alias("_b"),
            F.col("body").isNull().alias("_bn"),
            reason.alias("reason"),
        )
        .dropDuplicates(["kind", "url", "fetched_at", "status", "error", "_b", "_bn"])
        .drop("_b", "_bn")
    )


def fetch_quarantine(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Fetch rows of all kinds that cannot be decoded, with reason http_error or bad_body;
    written."""
    return published(quarantine_rows(landing.fetch_log(spark, base_dir)), out or scratch_path(spark, "fetch_quarantine"))


# Questions about the records ---------------------------------------------------------------

def tallest_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.tallest_entities(materialize(entities(spark, base_dir, "name", "height")))


def branching_chain_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.branching_chain_count(chains(spark, base_dir))


def best_experience_in_type(spark: SparkSession, base_dir: str, type_name: str = "dusk") -> DataFrame:
    """Only the documents of the type's members are checked and decoded."""
    mem = materialize(members(spark, base_dir).where(F.col("type_name") == type_name))
    urls = bounded_broadcast(mem.select(F.col("member_url").alias("url")), MAX_MEMBERS)
    fetches = landing.fetches(spark, base_dir, "entity").join(urls, "url", "left_semi")
    decoded = snap.current_documents(
        fetches, lambda rows, carry: docs.decode_entities(rows, ["name", "is_default", "base_experience"], carry))
    return q.best_experience_in_type(mem, decoded, type_name)


def level_up_move_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.level_up_move_lists(entities(spark, base_dir, "name", "is_default", "attack", "moves"))


def most_learned_level_up_move(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.most_learned_level_up_move(level_up_move_lists(spark, base_dir))


def level_up_move_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.level_up_move_frequency(level_up_move_lists(spark, base_dir))


def chain_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.chain_edges(chains(spark, base_dir), "chain")


def chain_edges_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.chain_edges(chains(spark, base_dir), "parent")


def edge_stat_deltas(spark: SparkSession, base_dir: str, pairing: str = "chain") -> DataFrame:
    return q.edge_stat_deltas(
        chains(spark, base_dir),
        materialize(entities(spark, base_dir, "name", "is_default", *STATS)),
        pairing,
    )


def largest_stat_gain_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.largest_stat_gain_all(edge_stat_deltas(spark, base_dir, "chain"))


def largest_stat_gain_top(spark: SparkSession, base_dir: str, k: int = 7) -> DataFrame:
    return q.largest_stat_gain_top(largest_stat_gain_all(spark, base_dir), k)


def largest_stat_gain_parent_top(spark: SparkSession, base_dir: str, k: int = 7) -> DataFrame:
    scored = q.largest_stat_gain_all(edge_stat_deltas(spark, base_dir, "parent"))
    return q.largest_stat_gain_top(scored, k)


def type_population(spark: SparkSession, base_dir: str) -> DataFrame:
    return ty.type_population(entities(spark, base_dir, "is_default", *SLOTS))


def type_double_damage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return ty.double_damage_edges(types(spark, base_dir))


def type_advantage_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ty.type_advantage_scores(
        materialize(entities(spark, base_dir, "name", "is_default", *SLOTS)), types(spark, base_dir)
    )


def type_advantage_top(spark: SparkSession, base_dir: str, k: int = 7) -> DataFrame:
    return ty.type_advantage_top(type_advantage_scores(spark, base_dir), k)


def matchup_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return mu.matchup_records(materialize(entities(spark, base_dir, "name", "is_default", *SLOTS)),
                              mu.damage_factors(current(spark, base_dir, "type")))


def best_team(spark: SparkSession, base_dir: str, size: int = 6) -> DataFrame:
    return mu.best_team(materialize(entities(spark, base_dir, "name", "is_default", *SLOTS)),
                        mu.damage_factors(current(spark, base_dir, "type")), size)


# Further questions -----------------------------------------------------------------------

def tallest_per_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.tallest_per_type(materialize(entities(spark, base_dir, "name", "height", *SLOTS)))


def top_experience_per_type(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return an.top_experience_per_type(
        entities(spark, base_dir, "name", "is_default", "base_experience", *SLOTS), k
    )


def entity_moves_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.moves_flat(entities(spark, base_dir, "name", "moves"))


def move_learner_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.move_learner_counts(entities(spark, base_dir, "name", "is_default", "moves"))


def level_learned_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.level_learned_histogram(entities(spark, base_dir, "name", "is_default", "moves"))


def version_group_level_up_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.version_group_level_up_counts(
        entities(spark, base_dir, "name", "is_default", "moves")
    )


def dual_type_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.dual_type_pair_counts(entities(spark, base_dir, "is_default", *SLOTS))


def type_weakness_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.type_weakness_counts(
        entities(spark, base_dir, "name", "is_default", *SLOTS), types(spark, base_dir)
    )


def chain_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.chain_nodes(current(spark, base_dir, "chain"))


def chain_depth_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.chain_depth_distribution(chain_table(current(spark, base_dir, "chain")))


def species_chain_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.species_chain_roots(chain_nodes(spark, base_dir))


def unmatched_chain_species(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.unmatched_chain_species(chain_nodes(spark, base_dir), entities(spark, base_dir, "name"))


def entities_without_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.entities_without_chain(
        entities(spark, base_dir, "name", "is_default"), chain_nodes(spark, base_dir)
    )


def chain_descendant_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.chain_descendant_closure(chain_nodes(spark, base_dir))


def link_in_degree_top(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return an.link_in_degree_top(
        entities(spark, base_dir, "species_url", "types", "moves", "abilities"), k
    )


def form_counts_per_species(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.form_counts_per_species(
        entities(spark, base_dir, "species_url", "species_name", "is_default")
    )


def effort_yield_by_stat(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.effort_yield_by_stat(entities(spark, base_dir, "is_default", "stats"))


def duplicate_entity_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.duplicate_entity_names(entities(spark, base_dir, "name"))


def top_stat_per_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_stat_per_entity(entities(spark, base_dir, "name", "is_default", *STATS))


def stat_gain_stat_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.stat_gain_stat_counts(largest_stat_gain_all(spark, base_dir))


def entity_stat_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.entity_stat_totals(materialize(entities(spark, base_dir, "name", "is_default", *STATS)))


def type_stat_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.type_stat_averages(
        entities(spark, base_dir, "is_default", "base_experience", *SLOTS, *STATS)
    )


def move_cooccurrence_top(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return an.move_cooccurrence_top(level_up_move_lists(spark, base_dir), k)


def type_membership_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.type_membership_mismatches(
        members(spark, base_dir), entities(spark, base_dir, *SLOTS)
    )


def type_advantage_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    from jsonweave.operators.graph import shortest_hops

    edges = ty.double_damage_edges(types(spark, base_dir)).where(F.col("target").isNotNull())
    return shortest_hops(edges, "type_name", "target").select(
        F.col("src").alias("type_name"), "reached", F.col("hops").cast("int")
    )


def entity_type_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    ents = entities(spark, base_dir, "name", "is_default", "type_1", "url_type_1", "type_2", "url_type_2")
    return docs.defaults(ents).select(
        "url", F.col("name").alias("creature"), "type_1", "url_type_1", "type_2", "url_type_2"
    )


def inherited_movepools(spark: SparkSession, base_dir: str) -> DataFrame:
    return li.inherited_movepools(entities(spark, base_dir, "name", "is_default", "moves"), chain_nodes(spark, base_dir))


def moves_before_evolving(spark: SparkSession, base_dir: str) -> DataFrame:
    details = an.moves_flat(docs.defaults(entities(spark, base_dir, "name", "is_default", "moves")))
    return li.moves_before_evolving(details, chain_nodes(spark, base_dir))


def species_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    links = docs.chain_nodes(current(spark, base_dir, "chain"), "*").select("species.name", "species.url")
    return li.species_crosswalk(links, entities(spark, base_dir, "name", "is_default", "species_url"))


def stat_archetypes(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    return ar.stat_archetypes(entities(spark, base_dir, "name", "is_default", *STATS), k)


# The crawl -------------------------------------------------------------------------------

def listing_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.listing_entries(landing.index_pages(spark, base_dir))


def listing_entry_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.listing_entry_maps(landing.index_pages(spark, base_dir))


def listing_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.listing_duplicates(landing.index_pages(spark, base_dir))


def fetch_resume_queue(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Listed entity and chain urls still lacking a usable fetch; written as the work list
    a restarted fetch consumes."""
    queue = cr.fetch_resume_queue(
        listing_entries(spark, base_dir), landing.fetch_log(spark, base_dir, ("entity", "chain"))
    )
    return published(queue, out or scratch_path(spark, "fetch_resume_queue"))


def unlisted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.unlisted_documents(
        listing_entries(spark, base_dir), landing.fetch_log(spark, base_dir, ("entity", "chain"))
    )


def requests_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.requests_per_url(landing.fetch_log(spark, base_dir))


def fetch_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.fetch_status_summary(landing.fetch_log(spark, base_dir))


def dangling_type_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.dangling_type_members(members(spark, base_dir), landing.fetches(spark, base_dir, "entity"))


def entity_history(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Slowly changing versions of every entity document; written."""
    hist = cr.entity_history(landing.fetches(spark, base_dir, "entity"))
    return published(hist, out or scratch_path(spark, "entity_history"))


# Moments inside the crawl month used when no moment is given.
DEFAULT_AS_OF = "2026-03-16 00:00:00+00:00"
DEFAULT_T1 = "2026-03-10 00:00:00+00:00"
DEFAULT_T2 = "2026-03-20 00:00:00+00:00"


def snapshot_as_of(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return snap.snapshot_as_of(landing.fetches(spark, base_dir, "entity"), as_of)


def entity_changes_between(spark: SparkSession, base_dir: str, t1: str = DEFAULT_T1,
                           t2: str = DEFAULT_T2) -> DataFrame:
    return cr.entity_changes_between(landing.fetches(spark, base_dir, "entity"), t1, t2)


def entity_field_type_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON kinds of each top-level field, documents with a repeated key inside included."""
    # Spark rejects such a document as a VARIANT unless this is set while the plan runs.
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return materialize(cr.entity_field_type_report(current(spark, base_dir, "entity")))
    finally:
        spark.conf.set(setting, before)


def body_archive(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """All fetched bodies, each stored once below ``out`` with logs that refer to them, and how often
    and when each was fetched."""
    tables = {name: landing.read_table(spark, base_dir, name) for name in ("index_pages", *landing.FETCH_TABLES.values())}
    return archive.store(tables, out or scratch_path(spark, "body_archive"))


# Estimates and models ---------------------------------------------------------------------

def approx_move_learners(spark: SparkSession, base_dir: str) -> DataFrame:
    return es.approx_move_learners(entities(spark, base_dir, "is_default", "moves"))


def approx_stat_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return es.approx_stat_quantiles(
        entities(spark, base_dir, "is_default", "base_experience", *STATS)
    )


def approx_heavy_level_up_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return es.approx_heavy_level_up_moves(level_up_move_lists(spark, base_dir))


def similar_move_set_pairs(spark: SparkSession, base_dir: str, min_moves: int = 5,
                           threshold: float = 0.5) -> DataFrame:
    return es.similar_move_set_pairs(level_up_move_lists(spark, base_dir), min_moves, threshold)


def base_experience_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return es.base_experience_model(
        entities(spark, base_dir, "name", "is_default", "base_experience", *STATS)
    )


# Streams, refresh and fetch ------------------------------------------------------------------

def entity_snapshot_stream(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The entity snapshot maintained from the entity fetch log read as a stream. Table and
    progress lie below ``out``, from where a later call goes on."""
    from jsonweave.streaming import jobs as sj

    work = out or scratch_path(spark, "entity_snapshot_stream")
    return sj.entity_snapshot_stream(
        spark, landing.table_path(base_dir, "entity_fetches"), f"{work}/out", f"{work}/checkpoint"
    )


def fetch_status_hourly_stream(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Requests and failures per kind, UTC hour and status over the three fetch streams;
    goes on from what lies below ``out``."""
    from jsonweave.streaming import jobs as sj

    work = out or scratch_path(spark, "fetch_status_hourly_stream")
    sources = {k: landing.table_path(base_dir, t) for k, t in landing.FETCH_TABLES.items()}
    return sj.fetch_status_hourly_stream(spark, sources, f"{work}/out", f"{work}/checkpoint")


def first_seen_entities_stream(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Each entity url once, at its first usable fetch, from the entity fetch stream; goes on
    from what lies below ``out``."""
    from jsonweave.streaming import jobs as sj

    work = out or scratch_path(spark, "first_seen_entities_stream")
    return sj.first_seen_entities_stream(
        spark, landing.table_path(base_dir, "entity_fetches"), f"{work}/out", f"{work}/checkpoint"
    )


def refresh_and_answer(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Snapshot, decoded tables and answers written under ``out``; resumable."""
    from jsonweave.refresh import refresh_and_answer as run

    return run(spark, base_dir, out or scratch_path(spark, "refresh_and_answer"))


def answers_by_day(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """What each day's fetches added, changed and did to the tallest height, the branching chains
    and the most learned move. Called again with the same ``out``, it loads only new fetches."""
    fetches = {kind: landing.fetches(spark, base_dir, kind) for kind in ("entity", "chain")}
    return daily.answers_by_day(spark, fetches, out or scratch_path(spark, "answers_by_day"))


def fetch_urls(spark: SparkSession, base_dir: str, out: str | None = None,
               transport=None, retries: int = 2, backoff: float = 0.2,
               timeout: float = 10.0, concurrency: int = 16,
               follow_links: bool = True) -> DataFrame:
    """Fetches every distinct URL listed by the current index pages, the pages they link to
    next and, with ``follow_links``, the type links of current entity documents (both
    slots, nulls skipped) and the member links of current type pages, once each. The
    attempts are written and returned: (url, fetched_at, status, body, error)."""
    from jsonweave.sources import fetch as fx

    pages = cr.current_pages(landing.index_pages(spark, base_dir))
    urls = cr.listing_entries(landing.index_pages(spark, base_dir)).select("url").unionByName(
        pages.select(F.from_json("body", "next string")["next"].alias("url"))
    )
    if follow_links:
        slots = entities(spark, base_dir, "url_type_1", "url_type_2")
        urls = urls.unionByName(
            slots.select(F.explode(F.array_compact(F.array("url_type_1", "url_type_2"))).alias("url"))
        ).unionByName(members(spark, base_dir).select(F.col("member_url").alias("url")))
    rows = fx.fetch(urls, transport or fx.http_transport,
                    concurrency=concurrency, retries=retries, backoff=backoff, timeout=timeout)
    return published(rows, out or scratch_path(spark, "fetch_urls"))


def crawl_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of what the index pages list has been fetched usably, per listed kind."""
    return cr.crawl_coverage(listing_entries(spark, base_dir), landing.fetch_log(spark, base_dir))
