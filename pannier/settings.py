"""Job defaults, and size limits that can be overridden in the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SEED = 123
DEFAULT_TOP_N = 5
EXPERIMENT = "basket-ranking"

# Default run IDs: the run currently being served and its predecessor.
SERVED_RUN = "c41d7e02"
PREVIOUS_RUN = "5b9a03f6"


@dataclass(frozen=True)
class IntSetting:
    """A positive integer setting, read from the session configuration on each access."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum size in bytes of a broadcast table; larger tables are shuffled.
BROADCAST_BYTES = IntSetting("spark.pannier.broadcastBytes", 64 * 2**20)

# Skew threshold: a key is split across tasks if it exceeds this row count and would dominate its task.
HOT_KEY_ROWS = IntSetting("spark.pannier.hotKeyRows", 40_000)

# Number of (basket, product) pairs that a training task holds in memory at a time.
BLOCK_PAIRS = IntSetting("spark.pannier.blockPairs", 1_000_000)

# Number of rating snapshot rows sorted and written per task.
SNAPSHOT_ROWS = IntSetting("spark.pannier.snapshotRows", 500_000)

# Input size limit in bytes per streaming micro-batch.
BATCH_BYTES = IntSetting("spark.pannier.batchBytes", 64 * 2**30)
