"""Start a Spark session with the default configuration for these jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def start_session(
    master: str | None = None, checkpoint_dir: str | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` settings override ``DEFAULT_SPARK_CONF``."""
    conf = SparkConf().setAppName("threadlens").set("spark.ui.enabled", "false")
    conf.set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if master:
        conf.setMaster(master)
    if checkpoint_dir:
        conf.set("spark.checkpoint.dir", checkpoint_dir)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
