"""Full refresh: landing, scoring, cleaning and feature building in order,
each stage reading only the previous stage's written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortlens.operators import rollup, validation
from shortlens.plans import datasets, model_table


def full_refresh(spark: SparkSession, search_pages: DataFrame, stats_pages: DataFrame,
                 comment_pages: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                 stop_words: DataFrame, folder: str) -> DataFrame:
    """Run the chain over landed pages, write every stage table below the fresh
    ``folder``, and return the model table."""
    w = datasets.write_stage
    w(validation.page_verdict_counts(
        validation.validate_landed_pages(search_pages, stats_pages, comment_pages)),
      folder, "page_verdicts")
    videos, comments = datasets.landed_tables(search_pages, stats_pages, comment_pages)
    videos = w(videos, folder, "videos")
    comments = w(comments, folder, "video_comments")
    scored = w(datasets.scored_comments(comments, lexicon, modifiers), folder, "video_comments_scored")
    enriched = w(rollup.attach_comment_rollup(videos, scored).select(*datasets.ENRICHED_COLUMNS),
                 folder, "videos_enriched")
    cleaned = w(datasets.cleaned_dataset(enriched), folder, "videos_cleaned")
    model, state = model_table.model_dataset(cleaned, stop_words)
    model = w(model, folder, "model")
    w(model_table.catalog(model, state), folder, "feature_catalog")
    spark.createDataFrame([(state.to_json(),)], "state string").write.mode("overwrite").json(
        f"{folder}/feature_state")
    w(datasets.stage_counts({"landed_hits": videos, "landed_comments": comments,
                             "enriched": enriched, "cleaned": cleaned, "model": model}),
      folder, "stage_counts")
    return model
