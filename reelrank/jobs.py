"""Named queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``
(``movie_catalog``, ``movie_ranks``, ``rating_messages``, ``dump_lines``).
Every function reads whole tables and returns a lazy DataFrame; jobs whose
purpose includes writing state (snapshots, quarantine, reports, streaming
checkpoints) write below the session's state folder
(:func:`reelrank.session.state_root`) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import codecs
from reelrank.operators import aggregates as A
from reelrank.operators import audits, enrich, ranking, sampling, sketches, windows
from reelrank.sources import dumps, seeds, tables, topic

# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeds.clean_catalog(tables.raw_catalog(spark, data_dir))


def clean_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeds.clean_ranks(tables.raw_ranks(spark, data_dir), clean_catalog(spark, data_dir))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.decoded_ratings(tables.raw_topic(spark, data_dir))


def scanned_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.scan(tables.raw_dump_lines(spark, data_dir))


def _dump_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scanned_dumps(spark, data_dir).select("movie_id", "title", "rating")


# --------------------------------------------------------------------------
# Topic records
# --------------------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that decode into typed ratings."""
    return decoded_messages(spark, data_dir)


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that are not valid ratings, with the raw text and a reason."""
    return _stored(spark, "reject_messages", message_rejects=topic.rejected_records(tables.raw_topic(spark, data_dir)))


def count_window_batches(spark: SparkSession, data_dir: str, size: int = windows.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Each record's count window of ``size`` consecutive records in its partition."""
    return windows.count_windows(topic.distinct_records(tables.raw_topic(spark, data_dir)), size)


def quantize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ratings mapped onto whole stars 0..5."""
    return decoded_messages(spark, data_dir).select(
        "topic_partition", "msg_offset", "rating", codecs.quantize_score(F.col("rating")).alias("quantized_rating")
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than 30 minutes behind what their partition already showed."""
    return windows.late_records(topic.distinct_records(tables.raw_topic(spark, data_dir)))


def half_hour_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ratings and their mean per 30-minute window of record time."""
    return windows.rating_volume(decoded_messages(spark, data_dir))


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, rejects and tombstones per 30-minute window."""
    return windows.reject_rate(topic.decode(tables.raw_topic(spark, data_dir)))


def half_hour_top_movies(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most-rated movies of every 30-minute window."""
    return windows.top_movies_per_window(decoded_messages(spark, data_dir), k)


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the most decoded records."""
    return enrich.most_rated(decoded_messages(spark, data_dir), k)


def approx_most_rated_movies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Heavily rated movies from a one-pass, bounded-memory summary."""
    return sketches.heavy_hitters(decoded_messages(spark, data_dir).select("movie_id"), share)


def message_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (movie, title) statistics of all decoded records."""
    return A.batch_stats(decoded_messages(spark, data_dir))


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records with the catalog's title and mean."""
    return enrich.enrich(decoded_messages(spark, data_dir), clean_catalog(spark, data_dir))


def stale_old_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose carried mean no longer matches the catalog."""
    return enrich.stale_old_ratings(decoded_messages(spark, data_dir), clean_catalog(spark, data_dir))


def encode_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records encoded as dump CSV lines."""
    d = decoded_messages(spark, data_dir)
    return d.select(
        "topic_partition",
        "msg_offset",
        codecs.encode_dump_line(F.col("movie_id"), F.col("title"), F.col("rating"), F.col("old_rating")).alias("line"),
    )


def message_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every decoded record into the catalog as one batch, counts growing.

    Stores the next catalog and the quarantined records.
    """
    store = _store(spark, "message_batch_refresh")
    ratings, rejects = topic.decoded_once(tables.raw_topic(spark, data_dir), store, "batch")
    store.write("message_rejects", "batch", rejects)
    catalog = store.write("catalog", "batch", A.refresh_catalog(clean_catalog(spark, data_dir), ratings, A.MODE_CORRECTED))
    store.commit("batch")
    return catalog


# --------------------------------------------------------------------------
# Dump files
# --------------------------------------------------------------------------


def dump_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid dump lines as typed ratings; lines that cannot be parsed go to a quarantine table."""
    lines = tables.raw_dump_lines(spark, data_dir)
    return _stored(spark, "dump_scan", ratings=dumps.scan(lines), dump_rejects=dumps.rejects(lines))


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines that cannot be parsed."""
    return dumps.rejects(tables.raw_dump_lines(spark, data_dir))


def dump_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: label time, lines, valid ratings, distinct movies."""
    return dumps.manifest(tables.raw_dump_lines(spark, data_dir))


def encode_messages_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish parsed dump ratings as flat JSON messages."""
    value = codecs.encode_rating_json(F.col("movie_id"), F.col("title"), F.col("rating"), F.col("rating_old"))
    messages = scanned_dumps(spark, data_dir).select("dump_file", "line_no", value.alias("value"))
    return _sent(spark, "encode_messages_json", messages, ["dump_file", "line_no"])


def approx_distinct_movies_per_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct movies per dump file."""
    return sketches.approx_distinct_per_group(
        scanned_dumps(spark, data_dir), "dump_file", "movie_id", 0.01, "approx_movies"
    )


def per_file_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch statistics of each dump file applied as its own batch."""
    return A.rating_stats(scanned_dumps(spark, data_dir), ("dump_file", "movie_id", "title")).select(
        "dump_file", "movie_id", "title", "mean_rating", "std_rating", "rating_count"
    )


def batch_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (movie, title) statistics of the dump batch."""
    return A.batch_stats(_dump_ratings(spark, data_dir))


def touched_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of movies that occur in the dump batch."""
    return A.touched_rows(clean_catalog(spark, data_dir), _dump_ratings(spark, data_dir))


def blended_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched batch groups blended with the stored means."""
    return A.blend(batch_rating_stats(spark, data_dir), clean_catalog(spark, data_dir))


def unmatched_batch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch groups a refresh drops, and why."""
    return A.unmatched_groups(batch_rating_stats(spark, data_dir), clean_catalog(spark, data_dir))


def dump_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the dumps into the catalog, stored counts kept, and store it with the quarantine and the list of files."""
    from reelrank.plans.refresh import run_dump_refresh

    return run_dump_refresh(
        tables.raw_dump_lines(spark, data_dir), clean_catalog(spark, data_dir), _store(spark, "dump_refresh"), A.MODE_REFERENCE
    )


def dump_refresh_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the dumps into the catalog, counts growing, and store it with the quarantine and the list of files."""
    from reelrank.plans.refresh import run_dump_refresh

    return run_dump_refresh(
        tables.raw_dump_lines(spark, data_dir), clean_catalog(spark, data_dir), _store(spark, "dump_refresh_corrected"), A.MODE_CORRECTED
    )


def newly_eligible_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that cross the ranking threshold once counts grow."""
    catalog = clean_catalog(spark, data_dir)
    return audits.newly_eligible(catalog, A.refresh_catalog(catalog, _dump_ratings(spark, data_dir), A.MODE_CORRECTED))


# --------------------------------------------------------------------------
# Seeds, ranks and leaderboards
# --------------------------------------------------------------------------


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean catalog, one agreed row per movie, and quarantine the other rows."""
    raw = tables.raw_catalog(spark, data_dir)
    return _stored(spark, "catalog_load", catalog=seeds.clean_catalog(raw), catalog_quarantine=seeds.catalog_quarantine(raw))


def ranks_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean ranks, which reference a clean catalog movie, and quarantine the other rows."""
    raw, catalog = tables.raw_ranks(spark, data_dir), clean_catalog(spark, data_dir)
    return _stored(spark, "ranks_load", ranks=seeds.clean_ranks(raw, catalog), ranks_quarantine=seeds.ranks_quarantine(raw, catalog))


def catalog_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the stored tables."""
    return audits.constraint_violations(tables.raw_catalog(spark, data_dir), tables.raw_ranks(spark, data_dir))


def eligible_prior_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible movies with their mean and stored ranks."""
    return ranking.eligible_prior_ranks(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir))


def global_rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with a mean in one total order, best first."""
    return ranking.global_rating_rank(clean_catalog(spark, data_dir))


def rank_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions held by more than one movie."""
    return audits.rank_collisions(clean_ranks(spark, data_dir))


def rank_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible movies without a rank row, ineligible ones that keep one."""
    return audits.rank_coverage_gaps(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_rated(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir), k)


def top_risers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_risers(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir), k)


def top_fallers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_fallers(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir), k)


def leaderboard_reports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Publish the three boards of the stored state as CSV reports."""
    return _published(spark, "leaderboard_reports", ranking.leaderboards(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir), k))


def rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank in legacy mode (stale rows kept) and store the ranks."""
    return _stored(spark, "rank_refresh", ranks=ranking.rerank(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir)))


def rank_refresh_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank to one row per eligible movie, positions without gaps, and store the ranks."""
    ranks = ranking.rerank(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir), mode=A.MODE_CORRECTED)
    return _stored(spark, "rank_refresh_corrected", ranks=ranks)


def leaderboard_reports_corrected(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Publish the three boards of corrected ranks as CSV reports."""
    catalog = clean_catalog(spark, data_dir)
    ranks = ranking.rerank(catalog, clean_ranks(spark, data_dir), mode=A.MODE_CORRECTED)
    return _published(spark, "leaderboard_reports_corrected", ranking.leaderboards(catalog, ranks, k, A.MODE_CORRECTED))


def mode_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose mean, count or rank differs between the two modes."""
    catalog = clean_catalog(spark, data_dir)
    ranks = clean_ranks(spark, data_dir)
    ratings = _dump_ratings(spark, data_dir)
    outcomes = []
    for mode, tag in ((A.MODE_REFERENCE, "ref"), (A.MODE_CORRECTED, "cor")):
        refreshed = A.refresh_catalog(catalog, ratings, mode)
        best = ranking.best_rank_per_movie(ranking.rerank(refreshed, ranks, mode=mode))
        outcomes.append(
            refreshed.join(best, "movie_id", "left").select(
                "movie_id",
                F.col("avg_rating").alias(f"{tag}_avg_rating"),
                F.col("count").alias(f"{tag}_count"),
                F.col("movie_rank").alias(f"{tag}_rank"),
            )
        )
    both = outcomes[0].join(outcomes[1], "movie_id")
    same = (
        F.col("ref_avg_rating").eqNullSafe(F.col("cor_avg_rating"))
        & F.col("ref_count").cast(T.LongType()).eqNullSafe(F.col("cor_count"))
        & F.col("ref_rank").eqNullSafe(F.col("cor_rank"))
    )
    return both.where(~same).select(
        "movie_id", "ref_avg_rating", "cor_avg_rating", "ref_count", "cor_count", "ref_rank", "cor_rank"
    )


# --------------------------------------------------------------------------
# Sampling
# --------------------------------------------------------------------------


def profile_sample(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Seeded synthetic whole-star ratings, 10 per catalog movie by default."""
    return sampling.profile_sample(spark, clean_catalog(spark, data_dir), n, seed)


def rating_producer(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Publish seeded synthetic rating messages."""
    return _sent(spark, "rating_producer", sampling.rating_messages(spark, clean_catalog(spark, data_dir), n, seed), ["msg_seq"])


# --------------------------------------------------------------------------
# Jobs that keep state: each run writes below a fresh folder of the session's
# state root and returns what it stored.
# --------------------------------------------------------------------------


def _store(spark: SparkSession, job: str):
    from reelrank.session import run_folder
    from reelrank.sources.store import SnapshotStore

    return SnapshotStore(spark, run_folder(spark, job))


def _stored(spark: SparkSession, job: str, **outputs: DataFrame) -> DataFrame:
    """Store the outputs of a job as one committed batch and return the first as stored."""
    store = _store(spark, job)
    written = [store.write(table, job, rows) for table, rows in outputs.items()]
    store.commit(job)
    return written[0]


def _sent(spark: SparkSession, job: str, messages: DataFrame, order: list[str]) -> DataFrame:
    """Store messages and publish the value of each once, in the given order."""
    store = _store(spark, job)
    messages = store.write("messages", job, messages)
    topic.publish(messages, order, store, job)
    return messages


def _published(spark: SparkSession, job: str, boards: DataFrame) -> DataFrame:
    """Store the boards, write their CSV reports beside them, and return them."""
    from reelrank.plans.refresh import publish_reports

    store = _store(spark, job)
    boards = store.write("boards", job, boards)
    store.commit(job)
    publish_reports(boards, f"{store.root}/reports")
    return boards


def scheduled_refresh_cycle(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One refresh run: fold dumps (counts kept), re-rank, publish three boards.

    Writes the next catalog, ranks, boards, CSV reports and the consumed-file
    manifest, then commits the batch; replaying it changes nothing.
    """
    from reelrank.plans.refresh import run_refresh_cycle

    return run_refresh_cycle(
        tables.raw_dump_lines(spark, data_dir), clean_catalog(spark, data_dir), clean_ranks(spark, data_dir),
        _store(spark, "scheduled_refresh_cycle"), A.MODE_REFERENCE, k=k,
    )


def scheduled_refresh_cycle_corrected(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One refresh run in corrected mode: counts grow, one rank row per eligible movie."""
    from reelrank.plans.refresh import run_refresh_cycle

    return run_refresh_cycle(
        tables.raw_dump_lines(spark, data_dir), clean_catalog(spark, data_dir), clean_ranks(spark, data_dir),
        _store(spark, "scheduled_refresh_cycle_corrected"), A.MODE_CORRECTED, k=k,
    )


def seed_bootstrap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Validate the seeds, store clean tables, quarantine, and the first top-k snapshot."""
    from reelrank.plans.bootstrap import run_bootstrap

    return run_bootstrap(
        tables.raw_catalog(spark, data_dir), tables.raw_ranks(spark, data_dir), _store(spark, "seed_bootstrap"), k=k
    )


def sequential_dump_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after applying dump files one at a time in write-time order, a snapshot after each."""
    from reelrank.plans.refresh import run_sequential_refresh

    return run_sequential_refresh(tables.raw_dump_lines(spark, data_dir), clean_catalog(spark, data_dir), _store(spark, "sequential_dump_refresh"))


def _rank_history(spark: SparkSession, data_dir: str, job: str):
    from reelrank.plans.history import run_rank_history

    store = _store(spark, job)
    run_rank_history(tables.raw_dump_lines(spark, data_dir), clean_catalog(spark, data_dir), clean_ranks(spark, data_dir), store)
    return store.appended("history"), store.appended("refreshes")


def rank_history(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Positions of every movie in every half-hourly refresh, with the movement over ``days`` days."""
    from reelrank.plans.history import with_movement

    return with_movement(*_rank_history(spark, data_dir, "rank_history"), days)


def board_stays(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """When each movie entered and left the first ``k`` places, over all refreshes."""
    from reelrank.plans import history

    return history.board_stays(*_rank_history(spark, data_dir, "board_stays"), k)


def seed_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports of catalog and ranks into typed tables, and return them joined."""
    from reelrank.plans.bootstrap import run_seed_files_load

    return run_seed_files_load(tables.raw_seed_lines(spark, data_dir), _store(spark, "seed_files_load"))


def deviation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the spread of the dump batch into the stored deviations, and store the next catalog."""
    catalog = clean_catalog(spark, data_dir)
    store = _store(spark, "deviation_refresh")
    merged = store.write("deviations", "batch", A.merged_deviations(A.rating_stats(_dump_ratings(spark, data_dir), unrounded=True), catalog))
    store.write("catalog", "batch", A.apply_deviations(catalog, merged))
    store.commit("batch")
    return merged


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose ratings on the topic and in the dump files do not pair up."""
    landed = scanned_dumps(spark, data_dir).withColumnRenamed("rating_old", "old_rating")
    return audits.unpaired_ratings(decoded_messages(spark, data_dir), landed)


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and day, how far the ratings on the topic depart from the movie's stored profile."""
    return windows.rating_shifts(decoded_messages(spark, data_dir), clean_catalog(spark, data_dir))


def rank_uncertainty(spark: SparkSession, data_dir: str, min_count: int = ranking.DEFAULT_MIN_COUNT, z: float = 1.96) -> DataFrame:
    """Each ranked movie with the range of positions that the spread of its ratings allows."""
    return ranking.position_ranges(clean_catalog(spark, data_dir), min_count, z)


def rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose mean, rounded after every dump file, has drifted from the mean rounded once."""
    from reelrank.plans.refresh import run_sequential_refresh

    store, catalog = _store(spark, "rounding_drift"), clean_catalog(spark, data_dir)
    lines = store.write("all_lines", "input", dumps.parsed_table(tables.raw_dump_lines(spark, data_dir)))
    return A.rounding_drift(dumps.scan(lines), catalog, run_sequential_refresh(lines, catalog, store))


def new_movie_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add movies that the dump files rate but the catalog lacks, and return them."""
    from reelrank.plans.intake import run_movie_intake

    raw = tables.raw_catalog(spark, data_dir)
    return run_movie_intake(tables.raw_dump_lines(spark, data_dir), seeds.clean_catalog(raw), raw, _store(spark, "new_movie_intake"))


def seed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean catalog and ranks as CSV seed files, and return their records."""
    from reelrank.plans.backup import run_seed_export

    return run_seed_export(clean_catalog(spark, data_dir), clean_ranks(spark, data_dir), _store(spark, "seed_export"))


def database_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog and its ranks from the seed exports and all ratings on the topic."""
    from reelrank.plans.backup import run_rebuild

    return run_rebuild(tables.raw_seed_lines(spark, data_dir), tables.raw_topic(spark, data_dir), _store(spark, "database_rebuild"))


def land_dump_files(spark: SparkSession, data_dir: str, lines: int = 50_000) -> DataFrame:
    """Decoded records cut into dump files of at most ``lines`` lines, in
    (partition, offset) order, written as headerless CSV named by write time."""
    from reelrank.plans.landing import cut_into_files, write_dump_files
    from reelrank.session import run_folder

    cut = cut_into_files(encode_dump_lines(spark, data_dir), lines)
    return write_dump_files(cut, run_folder(spark, "land_dump_files"))


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from the earliest offset, each record once.

    The stream's checkpoint records consumed input, so a restart resumes
    without loss or repeats; the landed records are returned.
    """
    from reelrank.session import run_folder
    from reelrank.streaming import jobs as S

    run = run_folder(spark, "topic_source")
    S.land_topic(S.capture_stream(spark, tables.table_path(data_dir, tables.TOPIC_TABLE)), f"{run}/records",
                 f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/records").select(*topic.RECORD_COLUMNS)


def streaming_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-movie totals over the topic stream (final state)."""
    from reelrank.session import run_folder
    from reelrank.streaming import jobs as S

    run = run_folder(spark, "streaming_rating_totals")
    S.run_rating_totals(S.capture_stream(spark, tables.table_path(data_dir, tables.TOPIC_TABLE)), f"{run}/totals",
                        f"{run}/checkpoint")
    return S.read_rating_totals(spark, f"{run}/totals")


def topic_to_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bounded dump files and read the landed lines back."""
    from reelrank.session import run_folder
    from reelrank.streaming import jobs as S

    run = run_folder(spark, "topic_to_dumps")
    S.run_topic_to_dumps(
        S.capture_stream(spark, tables.table_path(data_dir, tables.TOPIC_TABLE)), f"{run}/dumps",
        f"{run}/quarantine", f"{run}/checkpoint",
    )
    return S.read_landed_dumps(spark, f"{run}/dumps")


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the topic into the stored means, re-rank and publish, as a stream;
    returns the boards of the last committed refresh."""
    from reelrank.session import run_folder
    from reelrank.streaming import jobs as S

    store = _store(spark, "streaming_refresh")
    run = run_folder(spark, "streaming_refresh")
    S.run_streaming_refresh(
        S.capture_stream(spark, tables.table_path(data_dir, tables.TOPIC_TABLE)), clean_catalog(spark, data_dir),
        clean_ranks(spark, data_dir), store, f"{run}/checkpoint", available_now=True,
    )
    return store.latest("boards")
