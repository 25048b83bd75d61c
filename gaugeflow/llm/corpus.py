"""A directory of corpus tables, each a Parquet file or directory named `<name>.parquet`.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
benchmark   item_id, text
pages       page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.byte_cnn import ByteNetwork, train_network
from gaugeflow.llm.examples import Examples, sample_training_examples
from gaugeflow.llm.texts import release_memory
from gaugeflow.llm.toxicity import ToxicityModel, train_toxicity
from gaugeflow.session import prepare_session

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
EOS_ID = 2
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5


class Corpus:
    """Reads the tables in a corpus directory and trains classifiers on its labels."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = prepare_session(spark)
        self.folder = str(path).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a corpus table by name."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def quality_network(self) -> ByteNetwork:
        """Train and return the quality classifier."""
        return train_network(self._examples("quality"))

    def toxicity_model(self) -> ToxicityModel:
        """Train and return the toxicity classifier."""
        model = train_toxicity(self._examples("toxic"))
        release_memory()
        return model

    def _examples(self, label_col: str) -> Examples:
        return sample_training_examples(
            self.read("documents"), self.read("labels"), label_col
        )
