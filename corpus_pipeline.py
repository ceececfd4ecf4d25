"""Documents made ready for language-model training, stage by stage.

Each stage takes (spark, documents, folder of the tables) and returns the documents it leaves, in the
same columns; the last returns packed sequences.  ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor never sends the job back to the start.  Only the
last stage's result stays there.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondekit.llm import mixing, packing, quality, secrets, simhash
from sondekit.llm.tokens import default_tokenizer
from sondekit.session import checkpoint_root
from sondekit.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_accepted(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_first(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with credentials in their text blotted out."""
    clean = secrets.redact(docs, secrets.corpus_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target shares of the domains ask for; what is left of the poor ones is not repeated."""
    return mixing.mix(docs, mixing.label_domains(read_table(spark, sf_dir, "labels")), capped=("poor",))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces, each with its place in a training sequence."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run wrote, on whatever file system it is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table.

    A null or empty text is scored by the quality model like any other and, where it is kept, shares one
    fingerprint with all texts without words, so at most one of them stays.  An empty table gives no pieces.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            delete_folder(spark, f"{folder}/{number - 1}")
    return docs
