"""From raw documents to token ids: the stages of a training corpus.

``run`` applies the stages in order.  Each stage's result is written as Parquet
under the session's shared checkpoint folder and read again for the next one, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import bpe, decontamination, line_dedup, quality_model, simhash
from folio.session import work_folder


#: Words of a benchmark item that a document must hold to be dropped: shorter items, such as a name, occur by chance.
LEAKED_WORDS = 8


def _free(docs: DataFrame, name: str) -> str:
    """A name for a helper column that no column of the documents has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model learnt from the quality labels accepts.

    Null and empty texts are scored like any other; repeated rows share their fate.
    """
    model = quality_model.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _free(docs, "score")
    return quality_model.score(docs, model, score_col=score).filter(F.col(score) >= 0.3).drop(score)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that an earlier document has too; no document is dropped."""
    removed = _free(docs, "removed")
    cleaned = line_dedup.remove_repeated_lines(docs, removed_col=removed).drop(removed)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Of rows that repeat an id, one stays.  A document without an id can't be named
    as the one to keep, so it stays.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    rows = _free(docs, "rows")
    first = groups.groupBy("doc_id").agg(F.min("component_id").alias("component"), F.count("*").alias(rows)).filter("doc_id = component").drop("component")
    kept = docs.join(first, "doc_id")
    once = kept.filter(F.col(rows) == 1).unionByName(kept.filter(F.col(rows) > 1).dropDuplicates(["doc_id"])).select(docs.columns)
    return once.unionByName(docs.filter("doc_id is null"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ``LEAKED_WORDS`` or more of a benchmark item; those without an id are told apart by their text."""
    key = _free(docs, "key")
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256))))
    leaks = decontamination.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=key).filter(F.col("n_equal") >= LEAKED_WORDS)
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode_texts(docs, bpe.vocabulary_path())
    return encoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
