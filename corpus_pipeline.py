"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a session, the previous stage's output, and the data directory, which also holds
``labels`` and ``benchmark``. All stages but the last preserve their input columns. Documents with
no words, including null texts, are dropped in the first stage, and duplicate rows in the third.
Any other column may be null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rinkhouse.llm.decontamination import drop_contaminated
from rinkhouse.llm.jaccard import drop_near_duplicates
from rinkhouse.llm.mixing import mix_sources
from rinkhouse.llm.quality_rules import filter_by_rules
from rinkhouse.llm.queries import quality_classifier
from rinkhouse.sources.folders import materialize
from rinkhouse.warehouse import read_tables


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or mostly stripped documents.

    ``n_chars`` is recomputed from the cleaned text.
    """
    return filter_by_rules(docs).withColumn("n_chars", length("text").cast("long"))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier, including those with no words.

    The classifier is trained on the raw documents, since the rules remove most negative examples.
    """
    return quality_classifier(spark, sf_dir).filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, *read_tables(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources. A document appears once per epoch that samples it, possibly never."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", apply_rules),
    ("quality_classifier", classify_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    (docs,) = read_tables(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
