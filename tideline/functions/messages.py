"""Reading JSON messages held as bytes.

A message is inspected once: its bytes are checked as UTF-8, parsed into a
VARIANT with ``try_parse_json`` (JVM-side, no Python), and each wanted field
is read with its JSON type, so a number, a string of digits and a boolean can
be told apart.  Field names are matched case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .timecols import millis_in_range

# Reasons a record cannot become an event row, in the order they are checked.
REASONS = ["null_value", "not_utf8", "not_json", "not_object", "missing_uid",
           "missing_eventid", "missing_eventTime", "bad_type"]

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def path(field: str) -> str:
    """A variant path selecting one top-level (or dotted) field by exact name."""
    return "$" + "".join(f'["{part}"]' for part in field.split("."))


def text_of(value) -> Column:
    """Message bytes as text; null when the bytes are not valid UTF-8."""
    t = _c(value).cast("string")
    return F.when(F.is_valid_utf8(t), t)


def parse(text) -> Column:
    """JSON text to VARIANT; null when it is not one JSON value.

    The parser stops after the first value and ignores what follows.  So the text
    is parsed as the first of two array elements: the second, a hash of the text, is
    only found in its place if nothing but the one value stands before it.
    """
    t = _c(text)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), F.xxhash64(t).cast("string"), F.lit("]")))
    # The lambda reads the parsed pair twice without parsing twice.
    return F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "bigint") == F.xxhash64(t), F.variant_get(p, "$[0]", "variant")))[0]


def starts_as_object(text) -> Column:
    return F.regexp_like(_c(text), F.lit(r"^[ \t\r\n]*\{"))


def is_object(text, variant) -> Column:
    """True when valid JSON text is an object."""
    return _c(variant).isNotNull() & starts_as_object(text)


def is_object_variant(v) -> Column:
    """True when a VARIANT holds a JSON object (cheap: reads only its type)."""
    return F.coalesce(F.try_variant_get(_c(v), "$", "map<string,variant>").isNotNull(), F.lit(False))


def field(variant, name: str) -> Column:
    """A field as VARIANT; SQL NULL when missing, a variant null when JSON null."""
    return F.variant_get(_c(variant), path(name), "variant")


def json_type(v) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, DECIMAL(p,s), OBJECT<..>, VOID..."""
    return F.schema_of_variant(_c(v))


def is_absent(v) -> Column:
    """Missing or JSON null."""
    v = _c(v)
    return v.isNull() | F.is_variant_null(v)


def is_string(v) -> Column:
    return json_type(v) == F.lit("STRING")


def is_integer(v) -> Column:
    """A JSON integer that fits in BIGINT."""
    t = json_type(v)
    return (t == F.lit("BIGINT")) | t.isin("INT", "SMALLINT", "TINYINT") | (
        t.startswith("DECIMAL") & t.endswith(",0)")
        & F.try_variant_get(_c(v), "$", "bigint").isNotNull())


def as_string(v) -> Column:
    return F.try_variant_get(_c(v), "$", "string")


def as_long(v) -> Column:
    return F.try_variant_get(_c(v), "$", "bigint")


def digits_to_long(s) -> Column:
    """A string of ASCII digits read as BIGINT; null for anything else."""
    s = _c(s)
    return F.when(F.regexp_like(s, F.lit(r"\A[0-9]+\z")), s.try_cast("bigint"))


def integer_or_digits(v) -> Column:
    """Value of a JSON integer, or of a string of digits; null otherwise."""
    return F.when(is_integer(v), as_long(v)).when(is_string(v), digits_to_long(as_string(v)))


def with_parsed(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_text`` (UTF-8 text or null), ``_v`` (parsed VARIANT or null) and
    ``_is_object`` (true for UTF-8 JSON object text), computed once per row.

    A one-element explode ends the projection, so a later filter on these
    columns is not pushed below it and does not repeat the parse.
    """
    text = text_of(F.col(value))
    staged = df.withColumn("_p_text", text).withColumn("_p_v", parse(F.col("_p_text")))
    parsed = F.struct(F.col("_p_text").alias("_text"), F.col("_p_v").alias("_v"),
                      F.coalesce(is_object(F.col("_p_text"), F.col("_p_v")), F.lit(False)).alias("_is_object"))
    keep = [F.col(f"`{c}`") for c in df.columns]
    return (staged.select(*keep, F.explode(F.array(parsed)).alias("_parsed"))
            .select(*keep, "_parsed._text", "_parsed._v", "_parsed._is_object"))


def inspect_events(df: DataFrame, time_field: str | dict[str, str] = "eventTime",
                   value: str = "value", out: str = "_event", keep_variant: bool = False) -> DataFrame:
    """Add struct column ``out`` with an event message's parsed fields and reason.

    Fields: uid, eventid, eventTime, uuid and reason, the first failing check
    in the order of ``REASONS`` (null for a valid event).  A uid given as a
    number becomes its decimal text.  ``time_field`` names the field holding
    event time, or maps each topic to its own field name.

    The message is parsed once and each field read once: every step is its
    own projection, so Spark evaluates the parse a single time per row rather
    than once per use.  With ``keep_variant`` the struct also holds ``v``, the
    parsed message, for callers that read more fields.
    """
    text = F.col(value).cast("string")
    staged = df.withColumn("_m_utf8", F.is_valid_utf8(text))
    staged = staged.withColumn("_m_v", F.when(F.col("_m_utf8"), parse(text)))
    v = F.col("_m_v")
    if isinstance(time_field, dict):
        etime = None
        for topic, name in time_field.items():
            pick = field(v, name)
            etime = (F.when(F.col("topic") == topic, pick) if etime is None
                     else etime.when(F.col("topic") == topic, pick))
    else:
        etime = field(v, time_field)
    staged = staged.select("*", field(v, "uid").alias("_m_uid"), field(v, "eventid").alias("_m_eid"),
                           etime.alias("_m_et"), field(v, "uuid").alias("_m_uuid"),
                           starts_as_object(text).alias("_m_obj"))
    staged = staged.select("*", *[json_type(F.col(c)).alias(c + "_t") for c in ("_m_uid", "_m_eid", "_m_et", "_m_uuid")])
    staged = staged.withColumn("_m_etv", _typed_integer_or_digits(F.col("_m_et"), F.col("_m_et_t")))

    def absent(c):
        return F.col(c).isNull() | (F.col(c + "_t") == F.lit("VOID"))

    uid_t, eid_t, uuid_t = F.col("_m_uid_t"), F.col("_m_eid_t"), F.col("_m_uuid_t")
    uid_ok = (uid_t == "STRING") | uid_t.isin(*_NUMBER_TYPES) | uid_t.startswith("DECIMAL")
    etv = F.col("_m_etv")
    etime_ok = etv.isNotNull() & millis_in_range(etv)
    uuid_ok = absent("_m_uuid") | (uuid_t == "STRING")
    reason = (F.when(F.col(value).isNull(), F.lit("null_value"))
              .when(~F.col("_m_utf8"), F.lit("not_utf8"))
              .when(v.isNull(), F.lit("not_json"))
              .when(~F.col("_m_obj"), F.lit("not_object"))
              .when(absent("_m_uid"), F.lit("missing_uid"))
              .when(absent("_m_eid"), F.lit("missing_eventid"))
              .when(absent("_m_et"), F.lit("missing_eventTime"))
              .when(~(uid_ok & (eid_t == "STRING") & etime_ok & uuid_ok), F.lit("bad_type")))
    fields = [
        as_string(F.col("_m_uid")).alias("uid"),
        etv.alias("eventTime"),
        as_string(F.col("_m_eid")).alias("eventid"),
        F.when(uuid_t == "STRING", as_string(F.col("_m_uuid"))).alias("uuid"),
        reason.alias("reason"),
    ]
    if keep_variant:
        fields.append(v.alias("v"))
    result = F.struct(*fields)
    keep = [F.col(f"`{c}`") for c in df.columns]
    # A one-element explode ends the chain: a later filter on the result
    # cannot be pushed below it, which would repeat the parse in the filter.
    return staged.select(*keep, F.explode(F.array(result)).alias(out))


def _typed_integer_or_digits(v, t) -> Column:
    """Value of a JSON integer, or of a string of digits, given its type name."""
    is_int = (t == F.lit("BIGINT")) | t.isin("INT", "SMALLINT", "TINYINT") | (t.startswith("DECIMAL") & t.endswith(",0)"))
    return F.when(is_int, as_long(v)).when(t == F.lit("STRING"), digits_to_long(as_string(v)))


def object_map(value) -> Column:
    """Top-level fields of a JSON object message as map<string,string>.

    Strings come unquoted, numbers and booleans as their JSON text, nested
    objects and arrays as compact JSON in their original member order, and a
    JSON null as a null value.  Null unless ``parse`` accepts the text as an object,
    so that field maps and typed events agree on what is valid.
    """
    text = text_of(value)
    return F.when(starts_as_object(text) & parse(text).isNotNull(), F.from_json(text, "map<string,string>"))


def one_line(text) -> Column:
    """JSON text on one line: raw line breaks can only stand between tokens."""
    return F.translate(_c(text), "\r\n", "  ")
