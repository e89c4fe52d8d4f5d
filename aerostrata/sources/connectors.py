"""Read and write Kafka topics and MongoDB collections using their Spark connectors.

Both require their connector on the classpath (``spark-submit --packages``). Addresses and
credentials come from the caller's options or from the session configuration.
"""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id

from aerostrata.functions.json_text import decode_utf8
from aerostrata.sources.store import Store


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster with one topic per feed, named ``<topic_prefix><feed>``."""

    servers: str
    topic_prefix: str = ""
    options: dict[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def read(
        self, spark: SparkSession, feed: str, *, streaming: bool = False
    ) -> DataFrame:
        """Read a feed's messages from the earliest offset, as a batch or as a stream."""
        reader = (spark.readStream if streaming else spark.read).format(self.format)
        subscription = {
            "subscribe": self.topic_prefix + feed,
            "startingOffsets": "earliest",
        }
        records = reader.options(**subscription | self._connection()).load()
        return records.select(
            col("partition").cast("bigint").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_time"),
            decode_utf8(col("key")).alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``topic`` (the feed name), ``key`` and ``value`` at least once."""
        topic = concat(lit(self.topic_prefix), "topic").alias("topic")
        writer = messages.select(topic, "key", "value").write.format(self.format)
        writer.options(**self._connection()).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | self.options


@dataclass(frozen=True)
class DocumentDatabase:
    """A MongoDB database that serves the dashboards."""

    database: str
    options: dict[str, str] = field(default_factory=dict)
    format: str = "mongodb"

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """Read all documents in a collection, excluding MongoDB's ``_id``."""
        return spark.read.load(format=self.format, **self._options(collection)).drop(
            "_id"
        )

    def replace(self, collection: str, rows: DataFrame) -> None:
        """Overwrite a collection with ``rows``."""
        rows.write.save(
            format=self.format, mode="overwrite", **self._options(collection)
        )

    def _options(self, collection: str) -> dict[str, str]:
        return {"database": self.database, "collection": collection} | self.options


@dataclass(frozen=True)
class DocumentFolder:
    """A file-backed substitute for ``DocumentDatabase`` when no server is available."""

    root: str

    def documents(self, spark: SparkSession, collection: str) -> DataFrame:
        """Read all documents in a collection as stored, including their unique ``_id``."""
        return Store(spark, f"{self.root}/{collection}").read(collection)

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """Read all documents in a collection, excluding ``_id``."""
        return self.documents(spark, collection).drop("_id")

    def replace(self, collection: str, rows: DataFrame) -> None:
        """Atomically overwrite a collection with ``rows``."""
        # Use one random prefix per load, because fully random IDs would not compress.
        prefix = lit(f"{uuid.uuid4().hex}-")
        row_id = F.hex(monotonically_increasing_id())
        documents = rows.select(concat(prefix, row_id).alias("_id"), "*")
        Store(rows.sparkSession, f"{self.root}/{collection}").replace(
            collection, documents
        )
