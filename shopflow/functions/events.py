"""JSON codecs for sale events and result rows, as column expressions.

Decoding reads every field as JSON text first and types it afterwards, so a single
unreadable field becomes null on its own instead of voiding the whole event. A message
may hold one object or an array of them; both decode through the same path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.parsing import parse_utc_timestamp, strip_spaces
from shopflow.schemas import EVENT_FIELDS

# Fields read from an event object, all as raw JSON text before typing.
_MALFORMED = "_malformed"
_RAW_EVENT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("id", *EVENT_FIELDS, "product_id", _MALFORMED)
    ]
)

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": JSON_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def utf8(col: Column) -> Column:
    """Binary to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def _wrapped(text: Column, kind: str = "string") -> tuple[Column, Column]:
    """The text's value read as ``kind``, and whether the text is exactly one JSON value.

    The value is parsed as member ``v`` of an object whose last member is a digest of the text.
    Parsing stops where the first value is complete, so a text that goes on after its value, or
    closes the wrapping object itself, never reaches the right digest.
    """
    digest = F.xxhash64(text).cast("string")
    whole = F.concat(F.lit('{"v":'), text, F.lit(',"end":"'), digest, F.lit('"}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(whole, f"v {kind}, end string", strict)
    return parsed["v"], parsed["end"] == digest


def whole_json(text: Column) -> Column:
    """The text if it is exactly one JSON value, else null."""
    _, whole = _wrapped(text)
    return F.when(whole, text)


def _opens_with(text: Column, bracket: str) -> Column:
    """Whether ``bracket`` is the first character after white space; the rest is not read."""
    return text.rlike(rf"^[\s\p{{Z}}]*\{bracket}")


def json_elements(text: Column) -> Column:
    """The objects of a JSON value as raw JSON texts.

    An array gives its elements, null for those that are no objects, and an object a
    one-element array; anything else, broken values included, gives null, which explodes to
    no rows. A text element is no object, even where it holds the JSON text of one.
    """
    _, whole = _wrapped(text)
    items, _ = _wrapped(text, "array<string>")
    # Zipped, not looked up by position: a lookup would parse the whole text again for each element.
    typed = F.from_json(text, T.ArrayType(T.VariantType()))
    objects = F.zip_with(items, typed, lambda e, t: F.when(F.schema_of_variant(t).startswith("OBJECT"), e))
    return F.when(_opens_with(text, "[") & whole, objects).when(_opens_with(text, "{") & whole, F.array(text))


def _raw_event(element: Column) -> Column:
    return F.from_json(element, _RAW_EVENT, {"columnNameOfCorruptRecord": _MALFORMED})


def parse_event(element: Column) -> Column:
    """The fields of one event object as raw JSON texts; null for anything else."""
    raw = _raw_event(element)
    return F.when(_opens_with(element, "{") & raw[_MALFORMED].isNull(), raw)


def _int(col: Column) -> Column:
    return strip_spaces(col).try_cast("int")


def typed_event_columns(raw: Column) -> dict[str, Column]:
    """Typed event fields from a struct of raw JSON texts. Unreadable values become null."""
    return {
        "id": strip_spaces(raw["id"]).try_cast("bigint"),
        "customer_id": _int(raw["customer_id"]),
        "product_name": raw["product_name"],
        "quantity": _int(raw["quantity"]),
        "state": raw["state"],
        "city": raw["city"],
        "branch": raw["branch"],
        "timestamp": parse_utc_timestamp(raw["timestamp"]),
        "date": strip_spaces(raw["date"]).try_cast("date"),
        "time": raw["time"],
        "month": _int(raw["month"]),
        "year": _int(raw["year"]),
        "shopping_experience": raw["shopping_experience"],
        "payment_method": raw["payment_method"],
        "total_amount": strip_spaces(raw["total_amount"]).try_cast("decimal(10,2)"),
    }


def event_customer(element: Column) -> Column:
    """The customer id of one event object; null if it has none or the text is no event."""
    return _int(parse_event(element)["customer_id"])


def explode_events(messages: DataFrame, value_col: str = "value", keep=()) -> DataFrame:
    """One row per event object in each message's JSON ``value``.

    ``position`` is the 0-based index of the object in its array (0 for a lone object);
    elements that are not objects are skipped. ``keep`` names message columns to carry.
    """
    text = utf8(F.col(value_col)) if dict(messages.dtypes)[value_col] == "binary" else F.col(value_col)
    # Elements are parsed before they become rows. A filter on rows parsed later would parse them again.
    events = F.transform(json_elements(F.col("_text")), _raw_event)
    parsed = messages.select(*keep, text.alias("_text")).select(
        *keep, F.posexplode(events).alias("position", "raw")
    ).where(F.col("raw").isNotNull() & F.col(f"raw.{_MALFORMED}").isNull())
    typed = typed_event_columns(F.col("raw"))
    return parsed.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        *[col.alias(name) for name, col in typed.items()],
    )


def event_json(df: DataFrame, fields, money_as_text: tuple = ("total_amount",)) -> Column:
    """A JSON object of the given columns: nulls kept, timestamps ISO in UTC with microseconds.

    Decimal columns named in ``money_as_text`` are written as strings with their scale.
    """
    cols = []
    for name in fields:
        col = F.col(name)
        if name in money_as_text:
            col = col.cast("string")
        cols.append(col.alias(name))
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)
