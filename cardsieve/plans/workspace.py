"""Directory layout for the tables shared between the four pipeline stages."""

from pyspark.sql import SparkSession

from cardsieve.sources.store import Store

# Output table names used by most jobs.
TRANSACTIONS = "transactions"
QUARANTINE = "quarantine"

# Metadata key for the upstream version that a stage was built from.
SOURCE_VERSION = "source_version"


class Workspace:
    """One store per stage, and one for the loader's CSV cache."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.cache = Store(spark, f"{path}/cache")
        self.loaded = Store(spark, f"{path}/loaded")
        self.clean = Store(spark, f"{path}/clean")
        self.features = Store(spark, f"{path}/features")
        self.model = Store(spark, f"{path}/model")
