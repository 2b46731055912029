"""Access to the input tables in a data directory."""

import logging
import threading

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.ordering import latest_per_key
from newsloom.runtime import collect_settings, resolve_output_dir, ensure_parallelism
from newsloom.sources import schemas
from newsloom.sources.files import Location
from newsloom.sources.outputs import Table
from newsloom.sources.text_files import (
    Embeddings,
    parse_embedding_lines,
    parse_log_lines,
    parse_news_lines,
    read_lines,
)

logger = logging.getLogger(__name__)

# Fallback text file for each table, read when there is no Parquet version.
TEXT_FILES = {
    "behaviors": "behaviors.tsv",
    "dev_behaviors": "dev_behaviors.tsv",
    "news": "news.tsv",
    "dev_news": "dev_news.tsv",
    "behavior_lines": "behavior_lines.tsv",
    "news_lines": "news_lines.tsv",
    "entity_vec_lines": "entity_embedding.vec",
    "relation_vec_lines": "relation_embedding.vec",
}

# Blend weights to sweep when the dataset provides none. Columns: name, tfidf, entity, als, knowledge.
DEFAULT_WEIGHT_CONFIGS = [
    ("Balanced", 0.25, 0.25, 0.25, 0.25),
    ("CF-Heavy", 0.2, 0.2, 0.4, 0.2),
    ("CBF-Heavy", 0.35, 0.35, 0.15, 0.15),
    ("Knowledge-Heavy", 0.2, 0.2, 0.2, 0.4),
]

MAX_STOP_WORDS = 100_000
STREAM_BATCH_BYTES = 32 * 2**30


class Dataset:
    """Reader for the input tables in a directory, each stored as ``<name>.parquet`` or as a text file.

    When a log or catalogue is first read from text, malformed lines are written with their ``line_no`` and ``reason``
    to the ``quarantine/<name>`` table in the output directory, and their count is logged.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.folder = data_dir
        self._output = output_dir
        self._parsed: dict[str, DataFrame] = {}
        self._parsing = threading.Lock()
        self._choosing = threading.Lock()

    @property
    def output(self) -> str:
        """The job's output directory. If none was given, a default is resolved on first access."""
        with self._choosing:
            self._output = self._output or resolve_output_dir(self.spark, None)
            return self._output

    def table(self, name: str) -> DataFrame:
        """Read a table with its predefined schema. The result may contain duplicate rows."""
        if name not in TEXT_FILES or self._has_parquet(name):
            return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        with self._parsing:
            if name not in self._parsed:
                self._parsed[name] = self._from_text(name)
            return self._parsed[name]

    def quarantine(self, name: str, rejected: DataFrame) -> int:
        """Overwrite an input's quarantine table with the rejected lines and return their count."""
        table = Table(self.spark, f"{self.output}/quarantine/{name}")
        count = table.replace(rejected).count()
        logger.log(
            logging.WARNING if count else logging.INFO,
            "%d bad lines are set aside in %s.",
            count,
            table.path,
        )
        return count

    def _from_text(self, name: str) -> DataFrame:
        path = f"{self.folder}/{TEXT_FILES[name]}"
        schema = schemas.TABLE_SCHEMAS[name]
        if not Location(self.spark, path).exists():
            raise FileNotFoundError(
                f"{self.folder} holds neither {name}.parquet nor {TEXT_FILES[name]}."
            )
        lines = read_lines(self.spark, path)
        if schema == schemas.LINES_SCHEMA:
            return lines
        accepted, rejected = (
            parse_log_lines(lines)
            if schema == schemas.LOG_SCHEMA
            else parse_news_lines(lines)
        )
        self.quarantine(name, rejected)
        return (
            accepted
            if schema == schemas.LOG_SCHEMA
            else latest_per_key(accepted, "news_id", "line_no")
        ).drop("line_no")

    def spread(self, name: str, *keys: str) -> DataFrame:
        """Read a table for parsing, repartitioning it across all cores if it has too few partitions."""
        return ensure_parallelism(self.table(name), *keys)

    def articles(self, name: str = "news") -> DataFrame:
        """Read an article catalogue, deduplicated by ``news_id``."""
        return self.spread(name, "news_id").dropDuplicates(["news_id"])

    def embeddings(self, kind: str) -> Embeddings:
        """Load the embeddings of the given ``kind``, either "entity" or "relation"."""
        return parse_embedding_lines(self.spread(f"{kind}_vec_lines"), f"{kind}_id")

    def stop_words(self) -> list[str]:
        """Return the dataset's stop words in lowercase, falling back to Spark's English defaults."""
        if not self._has_parquet("stop_words"):
            return StopWordsRemover.loadDefaultStopWords("english")
        rows = collect_settings(self.table("stop_words"), "stop words", MAX_STOP_WORDS)
        return sorted({word.lower() for (word,) in rows})

    def weight_configs(self) -> DataFrame:
        """Return the blend weight configurations to sweep, falling back to the defaults."""
        if not self._has_parquet("weight_configs"):
            return self.spark.createDataFrame(
                DEFAULT_WEIGHT_CONFIGS, schemas.TABLE_SCHEMAS["weight_configs"]
            )
        return self.table("weight_configs")

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        # Use a glob pattern so the path can match either a directory or a single file.
        return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def _has_parquet(self, name: str) -> bool:
        return Location(self.spark, f"{self.folder}/{name}.parquet").exists()
