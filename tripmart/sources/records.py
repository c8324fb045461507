"""Trip records of the message stream: JSON payloads made from landing rows.

Decoding stays in the JVM: the payload bytes are checked as UTF-8, parsed
into a VARIANT, and each of the five keys is read with its JSON type, so a
number or object where a string belongs is told apart from a string or a
null. Producing records is the reverse: ``to_json`` of the five fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import null_tokens_to_null
from tripmart.schemas import RAW_COLUMNS

# Why a record cannot be read, in the order the checks apply.
RECORD_REJECT_REASONS = ["invalid_json", "not_object", "missing_key", "bad_value"]

# The partition key producers send with every record.
DEFAULT_PARTITION_KEY = "partitionkey"


def _field(payload: Column, key: str) -> Column:
    return F.try_variant_get(payload, f"$.{key}", "variant")


def decode_records(records: DataFrame, apply_null_tokens: bool = True) -> DataFrame:
    """Records with the five text fields decoded and a ``reason`` when unreadable.

    Keeps every record column and adds ``text`` (the payload as UTF-8,
    invalid bytes replaced), the five fields (JSON null and null tokens
    become NULL) and ``reason`` (NULL for a readable record): 'invalid_json',
    'not_object', 'missing_key' or 'bad_value'. Callers that stage the rows
    afterwards (which applies null tokens) can leave them out here.
    """
    text = F.col("data").cast("string")
    # The parser ignores what follows the first value; inside a list and an
    # object, a second value or loose text makes the whole invalid.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))
    ).isNotNull()
    payload = F.when(F.is_valid_utf8(text) & alone, F.try_parse_json(text))
    with_payload = records.select("*", F.make_valid_utf8(text).alias("text"), payload.alias("_payload"))
    # Each step reads the previous step's columns, so every variant
    # expression is evaluated once per record.
    kinds = with_payload.select(
        "*",
        F.schema_of_variant("_payload").alias("_kind"),
        *[F.schema_of_variant(_field(F.col("_payload"), k)).alias(f"_kind_{k}") for k in RAW_COLUMNS],
    )
    missing = F.lit(False)
    bad = F.lit(False)
    for k in RAW_COLUMNS:
        missing = missing | F.col(f"_kind_{k}").isNull()
        bad = bad | ~F.col(f"_kind_{k}").isin("STRING", "VOID")
    reason = (
        F.when(F.col("_payload").isNull(), F.lit("invalid_json"))
        .when(~F.col("_kind").startswith("OBJECT"), F.lit("not_object"))
        .when(missing, F.lit("missing_key"))
        .when(bad, F.lit("bad_value"))
    )
    with_reason = kinds.select(*records.columns, "text", "_payload", reason.alias("reason"))
    def value(key: str) -> Column:
        text = F.try_variant_get(F.col("_payload"), f"$.{key}", "string")
        return null_tokens_to_null(text) if apply_null_tokens else text

    values = [F.when(F.col("reason").isNull(), value(k)).alias(k) for k in RAW_COLUMNS]
    return with_reason.select(*records.columns, "text", *values, "reason")


def trip_payloads(landing: DataFrame, partition_key: str = DEFAULT_PARTITION_KEY) -> DataFrame:
    """One record per landing row: ``partition_key`` and ``data``, a JSON object of the five fields.

    Values are sent as they are, with no null tokens applied; a NULL field is
    sent as the empty string, so every record has all five keys.
    """
    fields = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS])
    return landing.select(F.lit(partition_key).alias("partition_key"), F.to_json(fields).alias("data"))
