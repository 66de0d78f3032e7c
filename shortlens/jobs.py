"""Runnable jobs: each takes a session and the folder holding the tables and
returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``shortlens.operators``, ``shortlens.plans`` and ``shortlens.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.operators import cleaning, features, landing, rollup, sentiment, validation
from shortlens.plans import (
    approx, crawl, datasets, forecast, history, model_table, models, pasted, refresh, reports, selection, stats, study,
    upkeep,
)
from shortlens.streaming import jobs as streams
from shortlens.streaming import landing as stream_landing
from shortlens.streaming import upserts
from shortlens.session import run_folder
from shortlens.sources import csv, standing, tables
from shortlens.sources import pages as P


# --- landing ---------------------------------------------------------------

def search_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.search_flatten(tables.search_pages(spark, data_dir))


def stats_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.stats_flatten(tables.stats_pages(spark, data_dir))


def attach_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.attach_statistics(tables.search_pages(spark, data_dir),
                                     tables.stats_pages(spark, data_dir))


def failed_page_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.failed_page_split(tables.comment_pages(spark, data_dir))


def comments_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.comments_flatten(tables.comment_pages(spark, data_dir))


def first_n_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = landing.comments_flatten(tables.comment_pages(spark, data_dir))
    return landing.first_n_comments(flat).select("comment_seq", "video_id", "comment", "rank")


def first_n_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = landing.search_flatten(tables.search_pages(spark, data_dir))
    return landing.first_n_videos(hits).select(
        "ingest_seq", "video_id", "title", "channel", "publish_time")


def comments_of_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.comments_of_selected(tables.video_comments(spark, data_dir),
                                        tables.videos(spark, data_dir))


# --- rollups and cleaning of stored tables --------------------------------

def concat_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.concat_comments(tables.video_comments(spark, data_dir))


def avg_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.avg_sentiment(tables.video_comments(spark, data_dir))


def attach_comment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.attach_comment_rollup(tables.videos(spark, data_dir),
                                        tables.video_comments(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_keep_first(tables.videos(spark, data_dir))


# --- row features -------------------------------------------------------------

def time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.time_period(tables.videos(spark, data_dir))


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.extract_tags(tables.videos(spark, data_dir))


def clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.clean_title(tables.videos(spark, data_dir))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.title_tokens(tables.videos(spark, data_dir), tables.stop_words(spark, data_dir))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tag_frequency(features.extract_tags(tables.videos(spark, data_dir)))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_frequency(title_tokens(spark, data_dir))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.top_tags(tag_frequency(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.top_keywords(term_frequency(spark, data_dir))


def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.engagement_rates(tables.videos(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_encode(tables.videos(spark, data_dir))


def tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = features.extract_tags(tables.videos(spark, data_dir))
    return features.tag_multi_hot(tagged, features.top_tags(features.tag_frequency(tagged)))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tokenized = title_tokens(spark, data_dir)
    vocabulary = features.top_list(features.top_keywords(features.term_frequency(tokenized)),
                                   "term", "position", features.TOP_KEYWORDS)
    return features.keyword_counts(tokenized, vocabulary)


# --- scoring, chain and stage tables ----------------------------------------

def _stored(spark: SparkSession, data_dir: str):
    return (tables.videos(spark, data_dir), tables.video_comments(spark, data_dir),
            tables.lexicon(spark, data_dir), tables.modifiers(spark, data_dir))


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored comment and write the scored comment table."""
    _, comments, lex, mods = _stored(spark, data_dir)
    scored = datasets.scored_comments(comments, lex, mods)
    out = datasets.write_stage(scored, run_folder(spark, "score_comments"), "video_comments")
    return out.select("comment_seq", "video_id", "comment", "sentiment_score")


def scored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored comment table, then the enriched video table."""
    videos, comments, lex, mods = _stored(spark, data_dir)
    folder = run_folder(spark, "scored_dataset")
    scored = datasets.write_stage(datasets.scored_comments(comments, lex, mods), folder,
                                  "video_comments")
    enriched = rollup.attach_comment_rollup(videos, scored).select(*datasets.ENRICHED_COLUMNS)
    return datasets.write_stage(enriched, folder, "videos_enriched")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.scored_dataset(*_stored(spark, data_dir))


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the video table with rollups set on each video's first row, and
    return the rollup columns."""
    updated = datasets.keyed_update(*_stored(spark, data_dir))
    written = datasets.write_stage(updated, run_folder(spark, "keyed_update"), "videos")
    return written.select("ingest_seq", "video_id", "comments", "avg_sentiment")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing(_enriched(spark, data_dir))


def valid_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_range_filter(_enriched(spark, data_dir))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.cleaned_measures(*_stored(spark, data_dir))


def cleaned_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and log the row counts before and after."""
    folder = run_folder(spark, "cleaned_dataset")
    stored = _stored(spark, data_dir)
    cleaned = datasets.write_stage(datasets.cleaned_videos(*stored), folder, "videos_cleaned")
    # Enriching keeps every stored row, so the stored table gives its count.
    report = datasets.stage_counts({"enriched": stored[0], "cleaned": cleaned})
    datasets.write_stage(report, folder, "stage_counts")
    return cleaned


def _written_cleaned(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    folder = run_folder(spark, name)
    return datasets.write_stage(_cleaned(spark, data_dir), folder, "videos_cleaned"), folder


def column_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = _written_cleaned(spark, data_dir, "column_extents")
    prepared = model_table.prepare(cleaned, tables.stop_words(spark, data_dir))
    return stats.column_extents(prepared, model_table.SCALED)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = _written_cleaned(spark, data_dir, "minmax_scale")
    prepared = model_table.prepare(cleaned, tables.stop_words(spark, data_dir))
    state = model_table.fit(prepared)
    return prepared.select("video_id", *[
        model_table.scaled(c, *state.extents[c]).alias(c) for c in model_table.SCALED])


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table with its fitted state (tags and keywords behind
    the positional columns, extents and label codes)."""
    cleaned, folder = _written_cleaned(spark, data_dir, "model_dataset")
    model, state = model_table.model_dataset(cleaned, tables.stop_words(spark, data_dir))
    model = datasets.write_stage(model, folder, "model")
    spark.createDataFrame([(state.to_json(),)], "state string").write.mode("overwrite").json(
        f"{folder}/feature_state")
    return model


def model_dataset_named(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = _written_cleaned(spark, data_dir, "model_dataset_named")
    model, state = model_table.model_dataset(cleaned, tables.stop_words(spark, data_dir))
    return model_table.model_dataset_named(model, state)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, folder = _written_cleaned(spark, data_dir, "feature_catalog")
    model, state = model_table.model_dataset(cleaned, tables.stop_words(spark, data_dir))
    model = datasets.write_stage(model, folder, "model")
    return datasets.write_stage(model_table.catalog(model, state), folder, "catalog")


def csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as headed CSV and read it back."""
    folder = run_folder(spark, "csv_handoff")
    cleaned = datasets.cleaned_videos(*_stored(spark, data_dir))
    csv.write_csv(cleaned, f"{folder}/cleaned_csv")
    return csv.read_csv(spark, f"{folder}/cleaned_csv", cleaned.schema)


# --- landing jobs -------------------------------------------------------------

def _pages(spark: SparkSession, data_dir: str):
    return (tables.search_pages(spark, data_dir), tables.stats_pages(spark, data_dir),
            tables.comment_pages(spark, data_dir))


def land_video_hits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append landed video records to the video table of ``out`` (keyed by
    ingest_seq) and write the page validation report."""
    search, stats_p, comments_p = _pages(spark, data_dir)
    folder = run_folder(spark, "land_video_hits")
    datasets.write_stage(validation.page_verdict_counts(
        validation.validate_landed_pages(search, stats_p, comments_p)), folder, "rejected_pages")
    records = landing.hits_with_statistics(search, stats_p)
    path, span = f"{out or folder}/videos", crawl.page_span(search, landing.HITS_PER_PAGE)
    standing.append_rows(records, path, "ingest_seq", span)
    return standing.stored_rows(spark, path, records.schema, "ingest_seq")


def land_comments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append landed comment records to the comment table of ``out`` (keyed by
    comment_seq) and write the failed and cut pages."""
    search, stats_p, comments_p = _pages(spark, data_dir)
    folder = run_folder(spark, "land_comments")
    split = landing.failed_page_split(comments_p)
    datasets.write_stage(split.where("outcome <> 'usable'"), folder, "failed_and_cut_pages")
    videos = landing.hits_with_statistics(search, stats_p)
    records = landing.landed_comment_records(comments_p, videos)
    path, span = f"{out or folder}/video_comments", crawl.page_span(comments_p, landing.COMMENTS_PER_PAGE)
    standing.append_rows(records, path, "comment_seq", span)
    return standing.stored_rows(spark, path, records.schema, "comment_seq")


def raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl job: landed pages → video and comment tables → raw dataset."""
    search, stats_p, comments_p = _pages(spark, data_dir)
    folder = run_folder(spark, "raw_dataset")
    datasets.write_stage(validation.page_verdict_counts(
        validation.validate_landed_pages(search, stats_p, comments_p)), folder, "rejected_pages")
    videos, comments = datasets.landed_tables(search, stats_p, comments_p)
    videos = datasets.write_stage(videos, folder, "videos")
    comments = datasets.write_stage(comments, folder, "video_comments")
    raw = datasets.write_stage(datasets.raw_dataset(videos, comments), folder, "raw_dataset")
    datasets.write_stage(datasets.stage_counts(
        {"landed_hits": videos, "landed_comments": comments, "raw": raw}), folder, "stage_counts")
    return raw


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    search, stats_p, comments_p = _pages(spark, data_dir)
    landed_videos, landed_comments = datasets.landed_tables(search, stats_p, comments_p)
    videos, comments, lex, mods = _stored(spark, data_dir)
    folder = run_folder(spark, "stage_counts")
    # Counting needs each video's mean sentiment, not its joined texts.
    enriched = datasets.write_stage(datasets.enriched_measures(videos, comments, lex, mods),
                                    folder, "videos_enriched")
    firsts = cleaning.dedup_keep_first(enriched)
    complete = datasets.complete_measures(firsts)
    cleaned = cleaning.valid_range_filter(complete)
    return datasets.stage_counts({
        "landed_hits": landed_videos, "landed_comments": landed_comments,
        "stored_videos": videos, "stored_comments": comments, "enriched": enriched,
        "first_copies": firsts, "complete": complete,
        "cleaned": cleaned, "model": cleaned})


def full_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build all stage tables anew from the landed pages.  Those of ``out`` are
    replaced together once the last one is written; read them with
    ``standing.published``."""
    folder = out or run_folder(spark, "full_refresh")
    version = standing.new_version(folder)
    model = refresh.full_refresh(spark, *_pages(spark, data_dir), tables.lexicon(spark, data_dir),
                                 tables.modifiers(spark, data_dir), tables.stop_words(spark, data_dir), version)
    standing.publish(spark, folder, version)
    return model


def validate_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed page; write the quarantine, the deduplicated
    pages and the verdict counts."""
    search, stats_p, comments_p = _pages(spark, data_dir)
    folder = run_folder(spark, "validate_landed_pages")
    verdicts = datasets.write_stage(
        validation.validate_landed_pages(search, stats_p, comments_p), folder, "verdicts")
    datasets.write_stage(verdicts.where(F.col("verdict").isin("malformed", "error")), folder,
                         "quarantine")
    datasets.write_stage(validation.page_verdict_counts(verdicts), folder, "verdict_counts")
    for name, pages in (("search", search), ("stats", stats_p), ("comment", comments_p)):
        datasets.write_stage(P.one_copy_per_page(pages), folder, f"{name}_pages")
    return verdicts


def validate_video_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored video rows with issues; write the quarantine and counts."""
    folder = run_folder(spark, "validate_video_records")
    flagged = datasets.write_stage(cleaning.video_issues(tables.videos(spark, data_dir)),
                                   folder, "quarantine")
    datasets.write_stage(flagged.select(F.explode("issues").alias("issue"))
                         .groupBy("issue").count(), folder, "issue_counts")
    return flagged


# --- statistics and models ---------------------------------------------------

def _model(spark: SparkSession, data_dir: str, name: str):
    cleaned, folder = _written_cleaned(spark, data_dir, name)
    model, state = model_table.model_dataset(cleaned, tables.stop_words(spark, data_dir))
    return datasets.write_stage(model, folder, "model"), state, folder


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.train_test_split(_cleaned(spark, data_dir))


def data_check(spark: SparkSession, data_dir: str, preview_rows: int = 5) -> DataFrame:
    """Profile the cleaned table and show a preview of its first rows."""
    cleaned = datasets.write_stage(datasets.cleaned_videos(*_stored(spark, data_dir)),
                                   run_folder(spark, "data_check"), "videos_cleaned")
    cleaned.orderBy("video_id").show(preview_rows, truncate=40)
    return stats.data_check(cleaned)


def describe_core_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles take two passes over the cleaned table, so it is
    written once and read back."""
    cleaned, _ = _written_cleaned(spark, data_dir, "describe_core_variables")
    return stats.describe(stats.with_rates(cleaned), exact=True)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe(stats.with_rates(_cleaned(spark, data_dir)), exact=False)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = _model(spark, data_dir, "target_correlation")
    features = [c for c in model.columns if c not in models.NON_FEATURES]
    return stats.target_correlation(model, features)


def _training(spark: SparkSession, data_dir: str, name: str):
    model, state, folder = _model(spark, data_dir, name)
    features = models.model_features(model)
    rows = models.design(model, features).withColumn("split", models.split_label())
    rows = datasets.write_stage(rows, folder, "design")
    return rows.where("split = 'train'"), rows.where("split = 'test'"), features, folder


def linear_regression_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on the training videos and save the coefficient table."""
    train, _, features, folder = _training(spark, data_dir, "linear_regression_views")
    ols = models.fit_ols(train, features)
    return datasets.write_stage(ols.table(spark), folder, "linear_model")


def predict_views(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, features, _ = _training(spark, data_dir, "predict_views")
    ols = models.fit_ols(train, features)
    return test.select("video_id", F.col("views").alias("actual"),
                       models.predict(ols, test).alias("prediction"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.metrics(predict_views(spark, data_dir))


def _forest(spark: SparkSession, data_dir: str, name: str):
    train, test, features, folder = _training(spark, data_dir, name)
    forest = models.fit_forest(train, features)
    forest.write().overwrite().save(f"{folder}/random_forest")
    return forest, train, test, features


def random_forest_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest; score it on the test videos."""
    forest, train, test, features = _forest(spark, data_dir, "random_forest_views")
    scores = models.metrics(models.forest_predictions(forest, test, features))
    n_train = train.count()
    return scores.select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "r2", "rmse", "mae")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, _, _, features = _forest(spark, data_dir, "feature_importance")
    return models.importances(spark, forest, features)


def view_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, features, _ = _training(spark, data_dir, "view_drivers")
    return models.view_drivers(spark, models.fit_ols(train, features))


# --- reports ------------------------------------------------------------------

def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.comment_coverage(tables.videos(spark, data_dir),
                                    tables.video_comments(spark, data_dir))


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_engagement(tables.videos(spark, data_dir))


def channel_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_top_videos(tables.videos(spark, data_dir))


def channel_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_name_variants(tables.videos(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_cooccurrence(tables.videos(spark, data_dir))


def repeat_hits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_hits_report(tables.videos(spark, data_dir))


def daily_publish_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_publish_activity(tables.videos(spark, data_dir))


def upsert_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored hits into a keyed current-state table."""
    folder = run_folder(spark, "upsert_video_snapshot")
    return upserts.merge_batch(spark, tables.videos(spark, data_dir), folder)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stream_late_rows(tables.videos(spark, data_dir),
                                    tables.video_comments(spark, data_dir))


def time_period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = _written_cleaned(spark, data_dir, "time_period_performance")
    return reports.time_period_performance(cleaned)


def sentiment_band_views(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = _written_cleaned(spark, data_dir, "sentiment_band_views")
    return reports.sentiment_band_views(cleaned)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_distribution(_cleaned(spark, data_dir))


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_performance(_cleaned(spark, data_dir))


def keyword_view_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = _written_cleaned(spark, data_dir, "keyword_view_lift")
    tokenized = features.with_tokens(cleaned, tables.stop_words(spark, data_dir))
    vocabulary = features.top_list(features.top_keywords(features.term_frequency(tokenized)),
                                   "term", "position", features.TOP_KEYWORDS)
    return reports.keyword_view_lift(tokenized, vocabulary)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    _, comments, lex, mods = _stored(spark, data_dir)
    return reports.sentiment_distribution(datasets.scored_comments(comments, lex, mods))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_counts(tables.videos(spark, data_dir),
                                         tables.video_comments(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_tags(tables.videos(spark, data_dir))


def approx_like_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_like_rate_quantiles(tables.videos(spark, data_dir))


# --- streaming ------------------------------------------------------------------
# ``out`` keeps a stream's checkpoint and table; a later run with the same folder
# goes on where the last one ended.

def stream_dedup_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return streams.dedup_pages(spark, data_dir, out or run_folder(spark, "stream_dedup_pages"))


def stream_scored_comments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return streams.scored_comments(spark, data_dir, tables.lexicon(spark, data_dir),
                                   tables.modifiers(spark, data_dir),
                                   out or run_folder(spark, "stream_scored_comments"))


def stream_video_rollup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return streams.video_rollup(spark, data_dir, tables.lexicon(spark, data_dir),
                                tables.modifiers(spark, data_dir),
                                out or run_folder(spark, "stream_video_rollup"))


def stream_video_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return streams.video_upsert(spark, data_dir, out or run_folder(spark, "stream_video_upsert"))


def stream_landing_hourly(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return streams.landing_hourly(spark, data_dir, out or run_folder(spark, "stream_landing_hourly"))


def stream_tag_trends(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return streams.tag_trends(spark, data_dir, out or run_folder(spark, "stream_tag_trends"))


def stream_land_comments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return streams.land_comments(spark, data_dir, out or run_folder(spark, "stream_land_comments"))


def resume_after_stop(spark: SparkSession, data_dir: str, pages_per_batch: int = 512,
                      stop_after: int = 2) -> DataFrame:
    """Land comment pages in page_seq batches, stop after ``stop_after``
    batches, then resume from the last commit to the end."""
    folder = run_folder(spark, "resume_after_stop")
    search, stats_p, comments_p = _pages(spark, data_dir)
    args = (spark, search, stats_p, comments_p, f"{folder}/state", f"{folder}/video_comments",
            pages_per_batch)
    stream_landing.land_in_batches(*args, max_batches=stop_after)
    return stream_landing.land_in_batches(*args)


def channel_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_sentiment(_cleaned(spark, data_dir))


def hot_video_comment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hot_video_comment_share(tables.video_comments(spark, data_dir))


def period_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_segment_matrix(_cleaned(spark, data_dir))


def comment_length_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.comment_length_views(_cleaned(spark, data_dir), tables.video_comments(spark, data_dir))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    _, comments, lex, mods = _stored(spark, data_dir)
    return sentiment.lexicon_gaps(comments, lex, mods)


# --- standing crawl and forecasts -------------------------------------------------

def append_crawl(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append the landed pages to the collections and clean them anew.  What
    was landed is kept in ``out``; running again with the same folder appends
    only pages that are new."""
    folder = run_folder(spark, "append_crawl")
    return crawl.write_crawl(spark, _pages(spark, data_dir), _stored(spark, data_dir),
                             out or folder, f"{folder}/reports")


def crawl_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.crawl_worklist(*_pages(spark, data_dir))


def save_view_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the linear model of views on the stored training videos and save it
    with its feature state; returns the folder."""
    model, state, folder = _model(spark, data_dir, "view_model")
    features = models.model_features(model)
    train = models.design(model, features).where(models.split_label() == "train")
    forecast.ViewModel(models.fit_ols(train, features), state).save(spark, f"{folder}/saved")
    return f"{folder}/saved"


def predict_new_videos(spark: SparkSession, data_dir: str, model_folder: str | None = None) -> DataFrame:
    """Predict views of landed videos with the model saved in ``model_folder``
    (by default one fitted now on the stored tables) and write the
    predictions."""
    model = forecast.ViewModel.load(spark, model_folder or save_view_model(spark, data_dir))
    search, stats_p, comments_p = _pages(spark, data_dir)
    _, _, lex, mods = _stored(spark, data_dir)
    hits = landing.hits_with_statistics(search, stats_p)
    texts = landing.landed_comment_records(comments_p, hits).where(F.col("comment").isNotNull())
    scores = rollup.avg_sentiment(sentiment.score_comments(texts, lex, mods)).drop("n_scored")
    videos = cleaning.dedup_keep_first(hits).join(scores, "video_id", "left")
    prepared = model_table.prepare(videos, tables.stop_words(spark, data_dir))
    predicted = model.predictions(prepared).select(
        "video_id", F.col("prediction").alias("predicted_views"), F.col("actual").alias("actual_views"))
    return datasets.write_stage(predicted, run_folder(spark, "predict_new_videos"), "predictions")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = model_table.prepare(_cleaned(spark, data_dir), tables.stop_words(spark, data_dir))
    return forecast.forecast_backtest(datasets.write_stage(
        prepared, run_folder(spark, "forecast_backtest"), "prepared"))


def refresh_statistics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Give stored videos the counters of newly landed lookups and delete those
    no longer served.  The tables of ``out`` are replaced together; read them
    with ``standing.published``."""
    return upkeep.refresh_collections(tables.stats_pages(spark, data_dir), _stored(spark, data_dir),
                                      out or run_folder(spark, "refresh_statistics"))


def video_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the stored hits into the history table of ``out``."""
    return history.merge_history(tables.videos(spark, data_dir), out or run_folder(spark, "video_history"))


def pasted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the comments, write those pasted under several videos to a
    quarantine table, and compare each video's mean with and without them."""
    folder = run_folder(spark, "pasted_comments")
    marked = datasets.write_stage(pasted.mark_pasted(score_comments(spark, data_dir)), folder, "marked_comments")
    datasets.write_stage(marked.where("pasted"), folder, "quarantine")
    return pasted.pasted_shift(marked)


# --- the study and the choice of models ---------------------------------------------

def feature_group_value(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, features, _ = _training(spark, data_dir, "feature_group_value")
    return selection.feature_group_value(train, test, features)


def choose_views_model(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, features, folder = _training(spark, data_dir, "choose_views_model")
    return selection.choose_model(spark, train, test, features, folder)


def run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """From landed pages to findings: all tables, both models, all analyses."""
    words = (tables.lexicon(spark, data_dir), tables.modifiers(spark, data_dir), tables.stop_words(spark, data_dir))
    return study.run_study(spark, _pages(spark, data_dir), words, run_folder(spark, "run_study"))
