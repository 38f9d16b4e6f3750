"""strata: Spark-native jobs for student records, landing-zone curation,
keyed song catalogues, object-store notifications, event metrics and
text retrieval.

Every public function takes and returns DataFrames (or a SparkSession plus
a folder of Parquet tables) so that jobs compose with ``DataFrame.transform``
and stay one lazy plan until a sink runs.
"""

__all__ = ["session"]
