"""Every text-corpus job as a function of (spark, table folder).

Each reads the whole tables it needs and returns one row per document, page or
conversation, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import bpe, centroids, chat, decontamination, fill_in_middle, licenses, line_dedup, main_text, neighbours, quality_model, quality_rules, simhash, warc
from folio.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents: each document's fingerprint and the smallest id of its group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ranks = bpe.vocabulary_path()
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), ranks)
    decoded = bpe.decode_tokens(encoded, ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and sum up what the formatted text holds.

    Turns and trained text are read back from the output, so that the digests
    show that the template loses nothing.
    """
    events = conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit(None).cast("string").alias("message_id"), F.lit("message").alias("kind"), "role", "text"
    )
    formatted = chat.render(chat.fold_events(events))
    read = formatted.select(
        "conv_id",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measured = quality_rules.apply_rules(quality_rules.measure(_table(spark, folder, "documents")))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"base_failed": base_failed, "kept": ~base_failed & (F.size("failed") == 0)}).drop("n_lines")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, and the sentences that do so."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.main_text(_table(spark, folder, "pages"), text_col="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, with a fifth of the labels held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.learn(docs, _table(spark, folder, "labels").filter(~held_out))
    return quality_model.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with where and how much of them."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and list what the archives hold."""
    pages = _table(spark, folder, "pages")
    records = warc.read_archives(warc.write_archives(pages, work_folder(spark, "warc")))
    number = lambda column: F.regexp_extract(column, r"(-?\d+)$", 1).cast(pages.schema["page_id"].dataType)
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select(number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: where it is cut, and digests of the output and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.restored(F.col("form"), F.col("output"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its distance from the centroid and the sums of all distances."""
    clustered = centroids.cluster_vectors(_table(spark, folder, "embeddings"), clusters=16, rounds=3)
    return clustered.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
