"""Time-series queries on videos: activity, presence, and object tracking."""

from pyspark.sql import DataFrame, SparkSession

from framelake.operators import activity, presence, tracks
from framelake.operators.identities import track_identities
from framelake.sources.tables import read_detections


def video_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled timeline per video, with a moving average and a running total."""
    return activity.activity_timeline(read_detections(spark, data_dir))


def busiest_windows_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's three busiest 10-second windows."""
    return activity.busiest_windows(read_detections(spark, data_dir))


def unusual_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier windows with activity far above their video's baseline."""
    return activity.find_outlier_windows(read_detections(spark, data_dir))


def class_presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which each class is present in each video."""
    return presence.presence_intervals(read_detections(spark, data_dir))


def crowding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive frames with three or more persons."""
    return presence.crowding_episodes(read_detections(spark, data_dir))


def time_since_last_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the previous and next person detection times for every non-person detection."""
    return presence.time_since_last_person(read_detections(spark, data_dir))


def persons_around_car_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the persons detected shortly before, during and shortly after each car visit."""
    return presence.persons_around_visits(read_detections(spark, data_dir), "car")


def link_object_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every video box to an object track."""
    return tracks.with_track_numbers(
        tracks.link_tracks(read_detections(spark, data_dir))
    )


def distinct_objects_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tracked objects, rather than detections, per video, with their dwell time."""
    return tracks.distinct_objects(tracks.link_tracks(read_detections(spark, data_dir)))


def object_flow_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects per video and direction of movement."""
    return tracks.flow_directions(tracks.link_tracks(read_detections(spark, data_dir)))


def track_objects_through_occlusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every video detection an identity that is stable across crossings and occlusions."""
    return track_identities(read_detections(spark, data_dir))
