"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm.common.rows import encode_utf8
from govlake.llm.mixing.mixer import Recipe
from govlake.llm.mixing.targets import round_robin_weights

URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)
MIX = Recipe(round_robin_weights([5, 2, 1]), share=1.0, max_epochs=3)
MIN_LANGUAGE_SCORE = 0.1
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored_size(text: str) -> Column:
    """Return a document's size in a shard in bytes, including the record header."""
    return F.octet_length(encode_utf8(text)).cast("long") + RECORD_HEADER_BYTES


def held_out_for_language() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return _fold_id(3).eqNullSafe(1)


def held_out_for_toxicity() -> Column:
    """Return a predicate for the quarter of documents held out from toxicity model training."""
    return _fold_id(4).eqNullSafe(2)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
