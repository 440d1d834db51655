"""Readers for the tables of a text corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filingworks.llm.samples import is_held_out

_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")


@dataclass(frozen=True)
class Corpus:
    """The corpus tables in ``data_dir``, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def fingerprint(self, *table_names: str) -> str:
        """Return a fingerprint that changes when any non-empty file of these tables is added, removed or rewritten."""
        metadata_dfs = (
            self._read(name)
            .select(*(f"_metadata.{field}" for field in _FILE_METADATA_FIELDS))
            .distinct()
            for name in table_names
        )
        return ",".join(
            str(df.selectExpr("bit_xor(xxhash64(*))").first()[0]) for df in metadata_dfs
        )

    @property
    def documents(self) -> DataFrame:
        """Text documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def training_labels(self) -> DataFrame:
        """Binary (0/1) ``quality`` and ``toxic`` labels by ``doc_id``, excluding documents held out for evaluation."""
        return self._read("labels").where(~is_held_out())

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must not appear in training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Fetched web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Chat messages: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")
