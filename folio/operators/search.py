"""A word index of all extracted text.

The index is stored in order of its terms.  Parquet keeps the first and last term of
every block of rows, so looking a term up reads only the blocks that may hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of letters, marks and digits of any script.
TERM = r"[\p{L}\p{M}\p{N}]+"


def index_terms(extractions: DataFrame) -> DataFrame:
    """How often each term occurs on each page of a result.

    ``extractions`` are rows of ``flatten_extractions``.  Terms come from a record's
    ``value`` and from the strings in its ``words``, if that is an array; they are
    lower-cased and otherwise left as they are.  Records without a page share a
    null page.  Columns: term, result_path, page, hits.
    """
    # A map gives null for a field that a record lacks, and null texts have no terms.
    words = F.expr("try_variant_get(try_parse_json(extra['words']), '$', 'array<variant>')")
    strings = F.transform(F.filter(words, lambda w: F.schema_of_variant(w) == "STRING"), lambda w: F.try_variant_get(w, "$", "string"))
    texts = F.concat(F.array(F.col("extra")["value"]), F.coalesce(strings, F.array().cast("array<string>")))
    found = F.flatten(F.transform(F.array_compact(texts), lambda text: F.regexp_extract_all(text, F.lit(TERM), F.lit(0))))
    terms = extractions.select(F.explode(found).alias("term"), "result_path", F.col("OriginDocumentPage").alias("page"))
    return terms.groupBy(F.lower("term").alias("term"), "result_path", "page").agg(F.count("*").alias("hits"))


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Write an index in order of its terms and return it read back.

    Ranges are cut by term and result, so a term that is on most pages fills several of them.
    """
    order = ["term", "result_path", "page"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return index.sparkSession.read.parquet(path)


def find_term(spark: SparkSession, path: str, term: str) -> DataFrame:
    """Pages that hold a term, in any letter case, with the number of its occurrences."""
    return spark.read.parquet(path).filter(F.col("term") == F.lower(F.lit(term)))
