"""Schema drift detection: the fields and types producers send, including any the schema drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from footfall.functions.json import try_parse_object, object_if_valid, decode_utf8
from footfall.schemas import ATTRIBUTES, PAYLOAD

KNOWN_FIELDS = (*PAYLOAD.names, *(f"attributes.{name}" for name in ATTRIBUTES.names))

# Parsed as map<string, string>, the string "1" and the number 1 are indistinguishable. Prefixing
# the contents of every JSON string with "s" lets a value's first character identify its type.
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_JSON_OBJECT_SCHEMA = MapType(StringType(), StringType())


def _schema_signature(map_column: str) -> Column:
    """Return a JSON object's keys and type tags: each value's first character, "0" for numbers."""

    def get_type_tag(value: Column) -> Column:
        first_char = F.left(value, F.lit(1))
        return F.when(first_char.isin(*_JSON_TYPE_BY_FIRST_CHAR), first_char).when(
            value.isNotNull(), "0"
        )

    return F.struct(
        F.map_keys(map_column).alias("names"),
        F.transform(F.map_values(map_column), get_type_tag).alias("initials"),
    )


def _signature_fields(signature: Column, prefix: str) -> Column:
    """Return a signature's (`field`, `json_type`) pairs, keeping the last of any duplicate keys."""
    names = F.reverse(signature["names"])
    type_tags = F.reverse(signature["initials"])
    type_by_tag = F.create_map(
        *[F.lit(text) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for text in pair]
    )

    def describe_field(name: Column) -> Column:
        type_tag = F.element_at(type_tags, F.array_position(names, name).cast("int"))
        json_type = F.coalesce(F.try_element_at(type_by_tag, type_tag), F.lit("number"))
        return F.struct(
            F.concat(F.lit(prefix), F.substr(name, F.lit(2))).alias("field"),
            F.when(type_tag.isNull(), "null").otherwise(json_type).alias("json_type"),
        )

    return F.coalesce(F.transform(F.array_distinct(names), describe_field), F.array())


def payload_fields(messages: DataFrame) -> DataFrame:
    """Count parseable messages by top-level or attribute field and its JSON type.

    Producers send few distinct schemas, so messages are pre-aggregated by schema signature before
    the signatures are exploded into fields.
    """
    tagged_json = F.regexp_replace(
        decode_utf8("msg_value"), _JSON_STRING_PATTERN, '"s$1'
    )
    attributes_entries = F.filter(
        F.map_entries("top"), lambda entry: entry.key == "sattributes"
    )
    attributes_json = F.try_element_at(attributes_entries, F.lit(-1))["value"]
    fields = F.array_union(
        _signature_fields(F.col("top"), ""),
        _signature_fields(F.col("nested"), "attributes."),
    )
    return (
        messages.withColumn(
            "attempt", try_parse_object(tagged_json, _JSON_OBJECT_SCHEMA)
        )
        .withColumn("top", object_if_valid(F.col("attempt")))
        .withColumn("nested", F.from_json(attributes_json, _JSON_OBJECT_SCHEMA))
        .groupBy(
            _schema_signature("top").alias("top"),
            _schema_signature("nested").alias("nested"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .select("*", F.inline(fields))
        .groupBy("field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field").isin(*KNOWN_FIELDS))
    )
