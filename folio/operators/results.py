"""Result files: parsing, flattening, ordering and quality checks.

A result file is one JSON envelope.  ``parse_results`` reads each body once
into a row holding the document name, the processed page count and the record
array; everything downstream works on that row or on its exploded records.
Per-result audits use the record array of the row directly, so they need no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.jsonfields import as_double, as_int, as_written, element_object, mark_values, marked_int, parse_object
from folio.functions.paths import name_of
from folio.operators.partitioning import spread
from folio.functions.redact import leak_count
from folio.sources.files import index_results

RECORD = "MAP<STRING, STRING>"
ENVELOPE = (
    "response: STRUCT<processedDocument: STRUCT<name: STRING>, "
    "result: STRUCT<METADATA: STRUCT<pagesProcessed: STRING>, RESULT: ARRAY<STRING>>>"
)

# Record fields that flatten_extractions types; all others stay in ``extra``.
TYPED_FIELDS = ["OriginDocumentName", "OriginDocumentPage", "label", "confidence", "pid"]


def parse_results(result_files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per result file: document name, pages processed, records, parse error.

    ``parse_error`` is "invalid_json" when the body is not one JSON object and
    "no_response" when it has no object member ``response``; the other columns
    are then null.  ``records`` keeps the object elements of
    ``response.result.RESULT`` in order, each as a map from field name to text
    (strings as their text, numbers as written, other values as compact JSON, JSON
    null as null).  ``ordinals`` has each record's 0-based position in that array.

    Columns: result_path, origin_document_name, pages_processed, records,
    parse_error, ordinals, then the input columns named in ``carry``.
    """
    # Each parse stage is produced by a one-row generator.  Filters written
    # downstream (on parse_error, or inferred from exploding the records) can
    # then not be pushed beneath the parse and repeat it once per reference.
    envelope = parse_object(mark_values(F.col("body")), ENVELOPE)
    parsed = spread(result_files).select("result_path", *carry, F.explode(F.array(envelope)).alias("top"))
    response = F.col("top.response")
    elements = F.transform(
        response["result"]["RESULT"], lambda e, i: F.struct(i.alias("ordinal"), F.from_json(element_object(e), RECORD).alias("record"))
    )
    staged = parsed.select(
        "result_path",
        *carry,
        name_of(as_written(response["processedDocument"]["name"])).alias("origin_document_name"),
        marked_int(response["result"]["METADATA"]["pagesProcessed"]).alias("pages_processed"),
        F.when(F.col("top").isNull(), "invalid_json").when(response.isNull(), "no_response").alias("parse_error"),
        F.explode(F.array(F.filter(elements, lambda e: e.record.isNotNull()))).alias("kept"),
    )
    records = F.transform("kept", lambda e: F.transform_values(e.record, lambda k, v: as_written(v)))
    return staged.select(
        "result_path",
        "origin_document_name",
        "pages_processed",
        F.explode(F.array(records)).alias("records"),
        "parse_error",
        F.col("kept.ordinal").alias("ordinals"),
        *carry,
    )


def malformed_results(result_files: DataFrame) -> DataFrame:
    """Quarantine list: files that cannot be converted, with the reason and their length.

    Parsing and measuring happen in the same pass over the bodies.
    Columns: result_path, parse_error, chars.
    """
    sized = result_files.select("result_path", "body", F.char_length("body").cast("bigint").alias("chars"))
    return (
        parse_results(sized, carry=("chars",))
        .filter(F.col("parse_error").isNotNull())
        .select("result_path", "parse_error", "chars")
    )


def record_page(r: Column) -> Column:
    """OriginDocumentPage of a record: an integer number or integer text, else null."""
    return as_int(r["OriginDocumentPage"])


def record_confidence(r: Column) -> Column:
    """confidence of a record: a number or numeric text; NaN and other text give null."""
    return as_double(r["confidence"])


def flatten_extractions(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per record of every parsed result, repeats included.

    ``ordinal`` is the record's 0-based position in the result; ``OriginDocumentName`` comes
    from the envelope and replaces any record field of that name; fields other
    than the typed ones stay in ``extra``.

    Columns: result_path, ordinal, OriginDocumentName, OriginDocumentPage, label,
    confidence, pid, extra, then the parsed columns named in ``carry``.
    """
    rec = F.col("rec")
    return (
        parsed.filter(F.col("parse_error").isNull())
        .select("result_path", *carry, "origin_document_name", F.explode(F.arrays_zip("records", "ordinals")).alias("e"))
        .select("result_path", *carry, "origin_document_name", F.col("e.records").alias("rec"), F.col("e.ordinals").alias("ordinal"))
        .select(
            "result_path",
            F.col("ordinal").cast("int").alias("ordinal"),
            F.col("origin_document_name").alias("OriginDocumentName"),
            record_page(rec).alias("OriginDocumentPage"),
            rec["label"].alias("label"),
            record_confidence(rec).alias("confidence"),
            rec["pid"].alias("pid"),
            F.map_filter(rec, lambda k, v: ~k.isin(TYPED_FIELDS)).alias("extra"),
            *carry,
        )
    )


def filter_confidence(extractions: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Extractions with ``confidence >= threshold``; null confidence is dropped."""
    return extractions.filter(F.col("confidence") >= F.lit(float(threshold)))


def sort_keys() -> list[Column]:
    """Page ascending, label ascending, confidence descending (nulls last), then record order."""
    return [
        F.col("OriginDocumentPage").asc_nulls_last(),
        F.col("label").asc_nulls_last(),
        F.col("confidence").desc_nulls_last(),
        F.col("ordinal").asc(),
    ]


def sort_extractions(extractions: DataFrame) -> DataFrame:
    """Rank each result's extractions: page, then label, then descending confidence.

    Nulls come last in each key and full ties keep record order, so ``position``
    runs 0 .. n-1 within a result.  The window is partitioned by result file,
    whose size is bounded by one document.
    """
    w = Window.partitionBy("result_path").orderBy(*sort_keys())
    return extractions.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def record_fields(parsed: DataFrame) -> DataFrame:
    """Every field name used in records, with the records and results using it.

    Columns: field, records, results.
    """
    return (
        parsed.filter(F.col("parse_error").isNull())
        .select("result_path", F.explode("records").alias("rec"))
        .select("result_path", F.explode(F.map_keys("rec")).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("result_path").alias("results"))
    )


def secret_leak_audit(result_files: DataFrame) -> DataFrame:
    """Stored files whose text still holds an unmasked API key, with the count."""
    counted = spread(result_files).select("result_path", leak_count(F.col("body")).cast("bigint").alias("occurrences"))
    return counted.filter(F.col("occurrences") > 0)


def result_name_body_mismatch(result_files: DataFrame) -> DataFrame:
    """Files whose name disagrees with their body about state or job id.

    The name is indexed as in ``index_results`` and the body parsed in the same
    projection, so the check is one pass with no join.  A null on one side
    counts as a difference; states compare without letter case.  A state that is
    no string counts as none.
    Columns: result_path, state, body_state, job_id, body_job_id.
    """
    # One-row generator: the filters below can't be pushed beneath the parse.
    top = F.explode(F.array(parse_object(F.col("body"), "id: STRING, state: VARIANT")))
    named = index_results(result_files.select("result_path", top.alias("top")), keep=("top",))
    checked = named.filter(F.col("state").isNotNull()).select(
        "result_path",
        "state",
        F.when(F.schema_of_variant("top.state") == "STRING", F.col("top.state").cast("string")).alias("body_state"),
        "job_id",
        F.col("top.id").alias("body_job_id"),
    )
    differs = ~F.lower("state").eqNullSafe(F.lower("body_state")) | ~F.col("job_id").eqNullSafe(F.col("body_job_id"))
    return checked.filter(differs)
