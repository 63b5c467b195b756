"""Scoring-request validation, quarantine and delivery bookkeeping.

A payload is parsed once with ``from_json`` into a struct of ``variant``
fields, so each field keeps its JSON type (number, string, null, ...) and
NaN / Infinity tokens parse as non-finite numbers. Every rule is a column
expression; an invalid delivery carries the sorted list of its failures.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.functions.columns import utc_date

NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]

# Allowed values of the enumerated request fields.
ENUMS = {
    "CODE_GENDER": ["M", "F", "Unknown"],
    "FLAG_OWN_CAR": ["Y", "N"],
    "FLAG_OWN_REALTY": ["Y", "N"],
}

# An object of history features that a request may hold besides its fields.
HISTORY_FIELD = "credit_history"
PAYLOAD_SCHEMA = ("rows array<struct<" + ", ".join(f"`{f}`: variant" for f in [*config.REQUEST_FIELDS, HISTORY_FIELD])
                  + ">>, end bigint")

# Text that counts as a number.
NUMBER = r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf(?:inity)?)\s*$"

MALFORMED = "*:malformed"


def _range_ok(field: str, d: Column) -> Column:
    """Range rule of a numeric field on its parsed double value."""
    if field in ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY"):
        return d > 0
    if field == "DAYS_BIRTH":
        return d < 0
    if field == "CNT_CHILDREN":
        return d >= 0
    if field.startswith("EXT_SOURCE_"):
        return (d >= 0) & (d <= 1)
    return F.lit(True)


def _numeric_error(field: str, v: Column) -> Column:
    t = F.schema_of_variant(v)
    d = F.try_variant_get(v, "$", "double")
    is_number = t.isin(NUMERIC_TYPES) | t.startswith("DECIMAL")
    is_numeric_text = (t == "STRING") & d.isNotNull() & F.try_variant_get(v, "$", "string").rlike(NUMBER)
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    whole_ok = F.lit(True)
    if field in config.INTEGER_REQUEST_FIELDS:
        whole_ok = ~finite | (d == F.floor(d))
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit("missing"))
        .when(~(is_number | is_numeric_text) | ~whole_ok, F.lit("type"))
        .when(~finite, F.lit("not_finite"))
        .when(~_range_ok(field, d), F.lit("range"))
    )


def _category_error(field: str, v: Column) -> Column:
    t = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    err = F.when(v.isNull() | (t == "VOID"), F.lit("missing")).when(t != "STRING", F.lit("type"))
    if field in ENUMS:
        err = err.when(~s.isin(ENUMS[field]), F.lit("enum"))
    return err


def _history_error(v: Column) -> Column:
    """A history that is there must be an object whose features are finite numbers or null."""
    is_object = F.schema_of_variant(v).startswith("OBJECT<")
    bad = F.lit(False)
    for f in config.SENT_HISTORY:
        value = F.try_variant_get(v, f"$.{f}", "variant")
        t, d = F.schema_of_variant(value), F.try_variant_get(value, "$", "double")
        finite = (t.isin(NUMERIC_TYPES) | t.startswith("DECIMAL")) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
        bad = bad | ~F.coalesce(finite | (t == "VOID"), F.lit(True))
    return F.when(has_history(v) & (~is_object | bad), F.lit("type"))


def has_history(v: Column) -> Column:
    return v.isNotNull() & (F.schema_of_variant(v) != "VOID")


def parse_payload(payload: Column) -> Column:
    """The payload's fields, or null unless it is exactly one JSON object.

    Spark stops reading at the end of the first object. So the payload is put into an
    array in another object, before a checksum of its text: whatever follows the
    payload's object is an error or a further element, or hides the checksum.
    """
    text = F.concat(F.lit('{"rows":['), payload, F.lit('],"end":'), F.xxhash64(payload), F.lit("}"))
    parsed = F.from_json(text, PAYLOAD_SCHEMA, {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(parsed), lambda p: (F.size(p["rows"]) == 1) & (p["end"] == F.xxhash64(payload)))
    return F.get(F.get(whole, 0)["rows"], 0)


def with_parsed(deliveries: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_req``, the payload parsed once per row.

    The struct comes out of a generator (``inline`` of a one-element array):
    a filter on it cannot be pushed below the generator, so the optimizer
    never inlines the JSON parse into each of the many rule expressions.
    """
    return deliveries.select(
        "*", F.inline(F.array(F.struct(parse_payload(F.col(payload_col)).alias("_req"))))
    )


@cache
def _errors(history: bool) -> Column:
    """All rules as one column over ``_req``. Stating them takes about a second, so it is done once, not for every micro-batch."""
    malformed = F.col("_req").isNull()
    field_errors = []
    for f in config.REQUEST_FIELDS:
        v = F.col("_req")[f]
        err = _numeric_error(f, v) if f in config.NUMERIC_FEATURES else _category_error(f, v)
        field_errors.append(F.when(err.isNotNull(), F.concat(F.lit(f + ":"), err)))
    if history:
        field_errors.append(F.concat(F.lit(HISTORY_FIELD + ":"), _history_error(F.col("_req")[HISTORY_FIELD])))
    return F.when(malformed, F.array(F.lit(MALFORMED))).otherwise(F.array_sort(F.array_compact(F.array(*field_errors))))


def with_validation(deliveries: DataFrame, payload_col: str = "payload", history: bool = False) -> DataFrame:
    """Add ``_req`` (parsed struct) and ``ERRORS`` (sorted failures, empty when valid).

    What a request holds as ``credit_history`` is checked only if ``history`` is true.
    """
    return with_parsed(deliveries, payload_col).withColumn("ERRORS", _errors(history))


def typed_fields(parsed: str = "_req") -> list[Column]:
    """The 15 request fields as typed columns (bigint day and child counts, double amounts and scores)."""
    out = []
    for f in config.REQUEST_FIELDS:
        v = F.col(parsed)[f]
        if f in config.INTEGER_REQUEST_FIELDS:
            out.append(F.try_variant_get(v, "$", "double").cast("bigint").alias(f))
        elif f in config.NUMERIC_FEATURES:
            out.append(F.try_variant_get(v, "$", "double").alias(f))
        else:
            out.append(F.try_variant_get(v, "$", "string").alias(f))
    return out


def sent_history(parsed: str = "_req") -> list[Column]:
    """The history features that a request brings along, and whether it has a history at all."""
    v = F.col(parsed)[HISTORY_FIELD]
    return [*[F.try_variant_get(v, f"$.{f}", "double").alias(f) for f in config.SENT_HISTORY],
            has_history(v).alias("USED_CREDIT_HISTORY")]


def validate_requests(deliveries: DataFrame, history: bool = False) -> DataFrame:
    """Valid requests as typed rows, one per request_id, from its earliest valid delivery.

    With ``history``, the history features sent within the request follow.
    """
    checked = with_validation(deliveries, history=history)
    valid = checked.where(F.size("ERRORS") == 0)
    first = valid.groupBy("request_id").agg(
        F.min_by(F.struct("received_at", "SK_ID_CURR", "payload"), F.col("received_at")).alias("_d")
    )
    reparsed = first.select(
        "request_id",
        F.col("_d.received_at").alias("received_at"),
        F.col("_d.SK_ID_CURR").alias("SK_ID_CURR"),
        parse_payload(F.col("_d.payload")).alias("_req"),
    )
    return reparsed.select("request_id", "received_at", "SK_ID_CURR", *typed_fields(), *(sent_history() if history else []))


def request_quarantine(deliveries: DataFrame, history: bool = False) -> DataFrame:
    """Invalid deliveries with every broken rule, one per (request_id, received_at)."""
    collapsed = deliveries.groupBy("request_id", "received_at").agg(F.min("payload").alias("payload"))
    checked = with_validation(collapsed, history=history)
    return checked.where(F.size("ERRORS") > 0).select(
        "request_id", "received_at", "ERRORS", F.col("payload").alias("PAYLOAD")
    )


def request_error_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantined deliveries per distinct 'FIELD:RULE' error."""
    return (
        quarantine.select(F.explode(F.array_distinct("ERRORS")).alias("ERROR"))
        .groupBy("ERROR")
        .agg(F.count(F.lit(1)).cast("bigint").alias("N_DELIVERIES"))
    )


def dedup_requests(deliveries: DataFrame) -> DataFrame:
    """One row per request_id: first and last arrival, delivery count, identical payloads."""
    return deliveries.groupBy("request_id").agg(
        F.min("received_at").alias("FIRST_RECEIVED_AT"),
        F.max("received_at").alias("LAST_RECEIVED_AT"),
        F.count(F.lit(1)).cast("bigint").alias("N_DELIVERIES"),
        ((F.min("payload") == F.max("payload")) & (F.count("payload") == F.count(F.lit(1)))).alias("SAME_PAYLOAD"),
    )


def channel_rejection_rate(deliveries: DataFrame) -> DataFrame:
    """Share of requests per channel that have no valid delivery.

    A request belongs to the channel that delivered it first; a valid delivery by
    any channel makes it valid.
    """
    per_request = with_validation(deliveries).groupBy("request_id").agg(
        F.min_by("channel", "received_at").alias("channel"), F.bool_and(F.size("ERRORS") > 0).alias("_rejected")
    )
    return per_request.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("N_REQUESTS"),
        F.count_if("_rejected").cast("bigint").alias("N_REJECTED"),
        (F.count_if("_rejected") / F.count(F.lit(1))).cast("double").alias("REJECT_RATE"),
    )


def lateness_seconds(received: Column, sent: Column) -> Column:
    return (F.unix_micros(received) - F.unix_micros(sent)) / F.lit(1_000_000.0)


def request_lateness_profile(deliveries: DataFrame) -> DataFrame:
    """Per channel: deliveries, missing client times, worst lateness and late counts."""
    late = lateness_seconds(F.col("received_at"), F.col("request_ts"))
    return deliveries.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("N_DELIVERIES"),
        F.count_if(F.col("request_ts").isNull()).cast("bigint").alias("N_NO_TIME"),
        F.max(late).alias("MAX_LATENESS_S"),
        F.count_if(late > 3600).cast("bigint").alias("N_LATE_1H"),
        F.count_if(late > 72 * 3600).cast("bigint").alias("N_LATE_72H"),
    )


def with_scoring_inputs(valid: DataFrame, impute: str = "zero", employed_median: float | None = None) -> DataFrame:
    """Replace the numeric fields by model inputs, as the scoring service prepares them.

    The sentinel sets DAYS_EMPLOYED_ANOM and becomes 0 (``impute='zero'``) or
    the training median (``impute='median'``); other values pass through as
    doubles and categories stay as sent. Other columns are kept.
    """
    if impute not in ("zero", "median"):
        raise ValueError("impute must be 'zero' or 'median'")
    fill = 0.0 if impute == "zero" else employed_median
    if fill is None:
        raise ValueError("impute='median' needs the training median of DAYS_EMPLOYED")
    is_sentinel = F.col("DAYS_EMPLOYED") == config.EMPLOYMENT_SENTINEL
    out = valid.withColumn(
        config.SENTINEL_FLAG, F.when(is_sentinel, F.lit(1)).otherwise(F.lit(0)).cast("int")
    )
    out = out.withColumn(
        "DAYS_EMPLOYED", F.when(is_sentinel, F.lit(float(fill))).otherwise(F.col("DAYS_EMPLOYED").cast("double"))
    )
    for f in config.NUMERIC_FEATURES:
        if f != "DAYS_EMPLOYED":
            out = out.withColumn(f, F.col(f).cast("double"))
    return out


def scoring_inputs(valid: DataFrame, impute: str = "zero", employed_median: float | None = None) -> DataFrame:
    """Valid requests prepared for the model: numerics, sentinel flag and categories as sent."""
    prepared = with_scoring_inputs(valid, impute, employed_median)
    return prepared.select(
        "request_id",
        *config.NUMERIC_FEATURES,
        config.SENTINEL_FLAG,
        *config.CATEGORICAL_FEATURES,
    )


def arrivals_by_week(deliveries: DataFrame, scored: DataFrame) -> DataFrame:
    """What became of the deliveries of each week (Monday to Sunday, UTC) in which any arrived.

    ``scored`` has one row per scored request: ``received_at`` of the delivery
    that was scored and its probability ``_p``. Valid deliveries that were not
    scored themselves are repeats.
    """
    day = utc_date(F.col("received_at"))
    week = F.date_sub(day, F.weekday(day)).alias("WEEK")
    arrived = with_validation(deliveries).groupBy(week).agg(
        F.count("*").alias("N_DELIVERIES"), F.count_if(F.size("ERRORS") > 0).alias("N_INVALID")
    )
    done = scored.groupBy(week).agg(F.count("*").alias("_scored"), F.avg("_p").alias("MEAN_P"))
    n_scored = F.coalesce("_scored", F.lit(0).cast("bigint"))
    return arrived.join(done, "WEEK", "left").select(
        "WEEK", "N_DELIVERIES", "N_INVALID", n_scored.alias("N_SCORED"),
        (F.col("N_DELIVERIES") - F.col("N_INVALID") - n_scored).alias("N_REPEATED"), "MEAN_P",
    )
