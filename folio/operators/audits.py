"""Page and encounter audits over parsed results and their extractions.

Checks that compare a result with its own pages (missing pages, coverage) are
computed from the record array of the parsed row, so they are narrow: no
shuffle and no join.  Checks that group extractions (encounters, labels) use
hash aggregation with partial aggregation before the shuffle, which keeps hot
keys such as a frequent label from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.paths import dir_of
from folio.operators.results import record_page


def _record_pages(records: Column) -> Column:
    """Typed page numbers of a record array, nulls dropped; an empty array for null records."""
    pages = F.transform(F.coalesce(records, F.array().cast("array<map<string,string>>")), record_page)
    return F.filter(pages, lambda p: p.isNotNull())


def _covered(records: Column, last: Column) -> Column:
    """Distinct pages 1 .. ``last`` that records name, ascending."""
    return F.array_sort(F.array_distinct(F.filter(_record_pages(records), lambda p: (p >= 1) & (p <= last))))


#: Pages listed at once when a gap is written out.
PIECE = 1_000_000


def missing_pages(parsed: DataFrame, include_last_page: bool = False) -> DataFrame:
    """Pages of each result's range that no extraction names.

    The range is 1 .. pages_processed-1 by default, which leaves the last
    processed page unchecked, or 1 .. pages_processed with ``include_last_page``.  The
    gaps between the pages named by a result's own records are found first and then
    written out piece by piece, so an absurd page count needs no long list.
    Columns: result_path, page.
    """
    last = F.col("pages_processed").cast("long") - (0 if include_last_page else 1)
    ok = parsed.filter(F.col("parse_error").isNull() & (last >= 1)).select("result_path", last.alias("last"), _covered(F.col("records"), last).alias("pages"))
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("pages").cast("array<long>"), F.array(F.col("last") + 1))
    # One-row generator: the list is made once, not for each gap.
    listed = ok.select("result_path", F.explode(F.array(ends)).alias("ends"))
    pairs = F.transform(F.slice("ends", F.lit(2), F.size("ends") - 1), lambda end, i: F.struct((F.get("ends", i) + 1).alias("start"), (end - 1).alias("end")))
    gaps = listed.select("result_path", F.explode(F.filter(pairs, lambda gap: gap.start <= gap.end)).alias("gap"))
    pieces = gaps.select("result_path", "gap.end", F.explode(F.sequence("gap.start", "gap.end", F.lit(PIECE).cast("long"))).alias("start"))
    # Generated code would hold all pages of a result at once.  A lambda has no generated
    # code, so Spark passes the pages on one by one.
    pages = F.transform(F.sequence("start", F.least(F.col("end"), F.col("start") + PIECE - 1)), lambda page: page.cast("int"))
    return pieces.select("result_path", F.explode(pages).alias("page"))


def page_coverage(parsed: DataFrame) -> DataFrame:
    """Per result: pages processed, extraction count, pages covered and pages missing."""
    ok = parsed.filter(F.col("parse_error").isNull())
    processed = F.greatest(F.coalesce("pages_processed", F.lit(0)), F.lit(0))
    return ok.select(
        "result_path",
        "pages_processed",
        F.when(F.col("records").isNull(), F.lit(0)).otherwise(F.size("records")).cast("bigint").alias("records"),
        F.size(F.array_distinct(_record_pages(F.col("records")))).cast("bigint").alias("pages_with_records"),
        (processed - F.size(_covered(F.col("records"), processed))).cast("bigint").alias("missing_pages"),
    )


def pages_by_pid(extractions: DataFrame) -> DataFrame:
    """Distinct pages, ascending, of each predicted encounter (result_path, pid).

    Null pids are left out; pids compare as exact text.
    Columns: result_path, pid, records, pages.
    """
    return (
        extractions.filter(F.col("pid").isNotNull())
        .groupBy("result_path", "pid")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.array_sort(F.collect_set("OriginDocumentPage")).alias("pages"),
        )
    )


def pages_without_pid(extractions: DataFrame) -> DataFrame:
    """Distinct pages holding at least one extraction without a pid (a null page included)."""
    return (
        extractions.filter(F.col("pid").isNull())
        .select("result_path", F.col("OriginDocumentPage").alias("page"))
        .distinct()
    )


def encounter_summary(extractions: DataFrame) -> DataFrame:
    """One row per encounter: rows, distinct pages, page span and distinct labels."""
    return (
        extractions.filter(F.col("pid").isNotNull())
        .groupBy("result_path", "pid")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.size(F.collect_set("OriginDocumentPage")).cast("bigint").alias("pages"),
            F.min("OriginDocumentPage").alias("first_page"),
            F.max("OriginDocumentPage").alias("last_page"),
            F.size(F.collect_set("label")).cast("bigint").alias("labels"),
        )
    )


def shared_pages(extractions: DataFrame) -> DataFrame:
    """Pages claimed by two or more encounters of one result, with those pids sorted."""
    return (
        extractions.filter(F.col("pid").isNotNull() & F.col("OriginDocumentPage").isNotNull())
        .groupBy("result_path", F.col("OriginDocumentPage").alias("page"))
        .agg(F.array_sort(F.collect_set("pid")).alias("pids"))
        .filter(F.size("pids") >= 2)
    )


def label_counts(extractions: DataFrame) -> DataFrame:
    """Rows per label (null as its own group) and the number of results using it."""
    return extractions.groupBy("label").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("result_path").alias("results")
    )


def confidence_by_label(extractions: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean confidence per label, over non-null confidences."""
    return (
        extractions.filter(F.col("confidence").isNotNull())
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("confidence").alias("min_confidence"),
            F.max("confidence").alias("max_confidence"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


QUANTILE_ACCURACY = 10_000


def approx_confidence_quantiles(extractions: DataFrame) -> DataFrame:
    """Approximate p10, p50 and p90 confidence per label, with an exact row count.

    ``percentile_approx`` keeps a mergeable sketch per label (rank error about
    1/accuracy), so partial aggregation happens before the shuffle.
    """
    q = F.percentile_approx("confidence", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        extractions.filter(F.col("label").isNotNull() & F.col("confidence").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("label", "rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )




def approx_distinct_encounters(parsed: DataFrame) -> DataFrame:
    """Distinct encounters and results per folder of results.

    An encounter belongs to one result, so counting distinct pids within each
    result's records and adding up gives the exact number without a sketch.
    """
    pids = F.array_distinct(F.filter(F.transform("records", lambda r: r["pid"]), lambda pid: pid.isNotNull()))
    return (
        parsed.select(dir_of("result_path").alias("dir"), F.size(pids).alias("encounters"))
        .filter("encounters > 0")
        .groupBy("dir")
        .agg(F.count(F.lit(1)).alias("results"), F.sum("encounters").cast("double").alias("encounters_estimate"))
    )


def encounter_label_counts(extractions: DataFrame) -> DataFrame:
    """Rows per (result, encounter, label), to spot encounters that lack a required field.

    Null pids are left out; a null label is a group of its own.
    Columns: result_path, pid, label, records.
    """
    return (
        extractions.filter(F.col("pid").isNotNull())
        .groupBy("result_path", "pid", "label")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def review_queue(extractions: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Results with extractions below the confidence threshold, for human review.

    A null confidence counts as below the threshold, since nothing vouches for
    it.  One row per result with at least one such extraction.
    Columns: result_path, records, below_threshold, share_below.
    """
    below = F.coalesce(F.col("confidence") < F.lit(float(threshold)), F.lit(True))
    return (
        extractions.groupBy("result_path")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(below).alias("below_threshold"))
        .filter(F.col("below_threshold") > 0)
        .withColumn("share_below", F.col("below_threshold") / F.col("records"))
    )
