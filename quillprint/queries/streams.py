"""Streaming reports, each of which runs until all available archive data is processed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quillprint.columns import POST_COLUMNS
from quillprint.operators.rosters import TRAINING_ROSTER
from quillprint.operators.timelines import ROLLING, get_public_accounts
from quillprint.queries.inputs import Inputs
from quillprint.streaming.activity import TypeActivityStream
from quillprint.streaming.records import PostLineStream, ProfileStream
from quillprint.streaming.rosters import ModelStream, RosterFileStream
from quillprint.streaming.timelines import EngagementStream, PredictionStream


def stream_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest fetch of each post from a stream of raw lines."""
    inputs = Inputs(spark, folder)
    posts = PostLineStream(spark, inputs.workspace).catch_up(
        inputs.archive.stream("post_lines")
    )
    return posts.selectExpr(*POST_COLUMNS, "line_id")


def stream_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's latest streamed profile and whether the account was ever private."""
    inputs = Inputs(spark, folder)
    return ProfileStream(spark, inputs.workspace).catch_up(
        inputs.archive.stream("profiles")
    )


def stream_engagement_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute engagement features over each public author's rolling timeline."""
    inputs = Inputs(spark, folder)
    job = EngagementStream(replace(inputs.corpus, timeline=ROLLING), inputs.workspace)
    return job.catch_up(inputs.archive.stream("posts"))


def stream_live_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Update each public author's predicted type as new posts arrive."""
    inputs = Inputs(spark, folder)
    corpus = replace(inputs.corpus, timeline=ROLLING)
    job = PredictionStream(corpus, inputs.current_model(), inputs.workspace)
    return job.catch_up(inputs.archive.stream("posts"))


def stream_score_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a prediction or a drop reason for every author in each incoming roster file."""
    inputs = Inputs(spark, folder)
    job = RosterFileStream(inputs.corpus, inputs.current_model(), inputs.workspace)
    return job.catch_up(inputs.archive.stream("roster_files"))


def stream_model_update(spark: SparkSession, folder: str) -> DataFrame:
    """Update the centroid model as labelled training authors arrive."""
    inputs = Inputs(spark, folder)
    job = ModelStream(inputs.corpus, inputs.workspace, inputs.model_path)
    return job.catch_up(
        inputs.archive.stream("roster").filter(f"roster_name = '{TRAINING_ROSTER}'")
    )


def stream_type_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts, replies, reposts and active authors by day and type for the training roster."""
    inputs = Inputs(spark, folder)
    labels = inputs.labelled(TRAINING_ROSTER).join(
        get_public_accounts(inputs.profiles()), "user_id"
    )
    return TypeActivityStream(labels, inputs.workspace).catch_up(
        inputs.archive.stream("posts")
    )
