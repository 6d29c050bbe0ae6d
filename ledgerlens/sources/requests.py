"""Validating scoring requests: JSON bodies with ten already-scaled numbers.

Each body is parsed once with ``json_tuple`` (JVM-side, no Python). A body is
rejected as ``malformed_json`` unless it is a JSON object, and otherwise with
``missing:<field>`` or ``invalid:<field>`` for the first failing field, in the
order of ``REQUEST_FIELDS``. Field names match case-sensitively and other keys
are ignored, also if they occur twice. A value is accepted if it is a JSON number or a string holding an
ASCII decimal number (white space around it allowed), and finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import materialize_columns

# The ten numeric fields of a scoring request, in validation order.
REQUEST_FIELDS = [
    "recency",
    "frequency",
    "monetary",
    "avg_transaction_value",
    "std_transaction_value",
    "num_unique_products",
    "most_frequent_channel_app",
    "most_frequent_channel_checkout",
    "most_frequent_channel_pay_later",
    "most_frequent_channel_web",
]

NUMBER_RE = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"

STRING_RE = r'"(?:[^"\\\x00-\x1F]++|\\.)*+"'


def validate_requests(requests: DataFrame, body: str = "body", keep: tuple[str, ...] = ("request_id", "received_at")) -> DataFrame:
    """One row per request: ``accepted``, ``reason`` and the ten doubles (null when rejected)."""
    raw_names = [f"_raw{i}" for i in range(len(REQUEST_FIELDS))]
    # In a list, text behind the object makes the list invalid or changes its length. The parser allows
    # single quotes and bare control characters in strings; what is left without proper strings shows them.
    listed = lambda end, length: F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit(end))) == length
    single = listed("]", 1) & listed(",0]", 2) & ~F.regexp_replace(body, STRING_RE, "").rlike("['\"]")
    parsed = requests.select(
        *keep,
        F.col(body).alias("_body"),
        F.when(single, F.json_object_keys(F.col(body))).alias("_keys"),
        F.json_tuple(F.col(body), *REQUEST_FIELDS).alias(*raw_names),
    )
    parsed = materialize_columns(parsed)
    numbers = parsed.select(
        *keep, "_body", "_keys", *raw_names,
        *[F.when(F.col(raw).rlike(NUMBER_RE), F.regexp_extract(F.col(raw), NUMBER_RE, 1).try_cast("double"))
          .alias(f"_n_{name}") for name, raw in zip(REQUEST_FIELDS, raw_names)],
    )
    numbers = materialize_columns(numbers)
    values = []
    reasons = []
    for name, raw in zip(REQUEST_FIELDS, raw_names):
        number = F.col(f"_n_{name}")
        finite = number.isNotNull() & (F.abs(number) < F.lit(float("inf")))
        values.append(F.when(finite, number))
        reasons.append(
            F.when(F.col(raw).isNull(), F.lit(f"missing:{name}")).when(~finite, F.lit(f"invalid:{name}"))
        )
    reason = F.when(F.col("_keys").isNull(), F.lit("malformed_json")).otherwise(F.coalesce(*reasons))
    staged = numbers.select(*keep, "_body", reason.alias("reason"), *[v.alias(n) for v, n in zip(values, REQUEST_FIELDS)])
    accepted = F.col("reason").isNull()
    return staged.select(
        *keep,
        accepted.alias("accepted"),
        "reason",
        *[F.when(accepted, F.col(n)).alias(n) for n in REQUEST_FIELDS],
        F.col("_body").alias("body"),
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    """Accepted requests as typed rows."""
    return validated.where("accepted").drop("body")


def request_rejects(validated: DataFrame) -> DataFrame:
    """Rejected requests with their body and reason."""
    return validated.where(~F.col("accepted")).select("request_id", "received_at", "body", "reason")
