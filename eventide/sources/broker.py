"""Decoding of broker records (key, value, topic, partition, offset, timestamp, headers).

Records arrive in the shape of Spark's Kafka source, so the same functions apply to
``spark.readStream.format("kafka")`` output and to records stored as files.

* ``is_json_object`` - true only for a value that is a well-formed JSON object
* ``decode_json``    - parse bytes as UTF-8 JSON into a struct; a wrong-typed
  field is null while the rest of the row stays
* ``headers_map``    - headers as a map, the last occurrence of a key winning
* ``replay_range``   - records of chosen partitions between two offsets
* ``upsert_table``   - a keyed log read as a table of latest values (null deletes)
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType, VariantType


def utf8(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a valid JSON object (not an array, scalar or broken text)."""
    return decode_json(text, "_ boolean").isNotNull()


def text_fields(schema: StructType, above: str = "") -> list[str]:
    """Dotted names of the text fields of a struct and of the structs in it."""
    names = []
    for f in schema.fields:
        if isinstance(f.dataType, StructType):
            names += text_fields(f.dataType, f"{above}{f.name}.")
        elif isinstance(f.dataType, StringType):
            names.append(above + f.name)
    return names


def untyped_text(schema: StructType) -> StructType:
    """``schema`` with its text fields read as they are, so that their JSON type can be seen."""
    def kind(t: DataType) -> DataType:
        return untyped_text(t) if isinstance(t, StructType) else VariantType() if isinstance(t, StringType) else t

    return StructType([StructField(f.name, kind(f.dataType)) for f in schema.fields])


def decode_json(text: Column, schema: str) -> Column:
    """Struct parsed from JSON text; null when the text is not a JSON object.

    A number, boolean, array or object in a text field gives null, like any other wrong type.
    """
    wanted = StructType.fromDDL(schema)
    # the text stands before its own hash in an outer object: text after the end of an object, which a parser
    # would not look at, leaves the hash out of its place
    mark = F.xxhash64(text)
    whole = F.concat(F.lit('{"value":'), text, F.lit(',"mark":'), mark.cast("string"), F.lit("}"))
    outer = StructType([StructField("value", untyped_text(wanted)), StructField("mark", LongType())])
    read = F.from_json(whole, outer, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    value = read["value"]
    for name in text_fields(wanted):
        field = read["value"]
        for part in name.split("."):
            field = field[part]
        value = value.withField(name, F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string")))
    return F.when(read["mark"] == mark, value)


def headers_map(headers: str = "headers") -> Column:
    """Map header key -> value bytes; a key repeated in one message keeps its last value."""
    h = F.coalesce(F.col(headers), F.array())
    keys = F.array_distinct(F.transform(h, lambda e: e["key"]))
    last = F.transform(keys, lambda k: F.struct(
        k.alias("key"),
        F.element_at(F.filter(h, lambda e: e["key"] == k), -1)["value"].alias("value")))
    return F.map_from_entries(last)


def replay_range(records: DataFrame, topic: str, starts: Mapping[int, int], ends: Mapping[int, int]) -> DataFrame:
    """Records of ``topic`` with ``starts[p] <= offset < ends[p]`` for each chosen partition ``p``."""
    cond = F.lit(False)
    for p, s in starts.items():
        cond = cond | ((F.col("partition") == p) & (F.col("offset") >= s) & (F.col("offset") < ends[p]))
    return records.where((F.col("topic") == topic) & cond)


def upsert_table(records: DataFrame, key_schema: str, key_field: str, value_schema: str,
                 value_fields: Sequence[str]) -> DataFrame:
    """Keyed log as a table: the latest usable message per key decides; a null value deletes.

    Messages whose value is present but not a JSON object are ignored. The result has
    the key field, the value fields and ``last_offset``.
    """
    parsed = records.select(decode_json(utf8("key"), key_schema)[key_field].alias(key_field), "offset", "value",
                            decode_json(utf8("value"), value_schema).alias("v"))
    parsed = parsed.where(F.col("value").isNull() | F.col("v").isNotNull())
    latest = (parsed.groupBy(key_field)
                    .agg(F.max_by(F.struct("offset", "v"), F.col("offset")).alias("m")))
    live = latest.where(F.col("m.v").isNotNull())
    return live.select(key_field, *[F.col(f"m.v.{f}").alias(f) for f in value_fields],
                       F.col("m.offset").alias("last_offset"))
